"""Column expressions for dates, arithmetic and the business rules for solved steps and churn."""
