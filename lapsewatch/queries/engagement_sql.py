"""Reference SQL for the queries in `engagement`."""

from lapsewatch.queries.programme_sql import ACTIVITY, CHECKPOINT, FEATURES, not_nan

DAILY_ENGAGEMENT = f"""WITH {FEATURES},
    firsts AS (SELECT min(day) AS first_day FROM daily GROUP BY user_id),
    days AS (SELECT day, count(*) AS n_submits, count(DISTINCT user_id) AS n_active FROM activity GROUP BY day)
SELECT *, n_churning / nullif(n_started, 0) AS churn_rate FROM (
    SELECT *, (SELECT count(*) FROM firsts WHERE first_day = day) AS n_new,
           (SELECT count(*) FROM firsts WHERE first_day <= day) AS n_started,
           (SELECT count(*) FROM features f WHERE f.day = days.day AND target_14d = 1) AS n_churning
    FROM days)"""

COHORT_RETENTION = f"""WITH {ACTIVITY},
    weeks AS (
        SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week FROM learner_activity)),
    grid AS (
        SELECT cohort_week, cohort_size, unnest(range((last_day - cohort_week) // 7 + 1))::INTEGER AS week_offset
        FROM (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size, (SELECT max(day) FROM activity) AS last_day
              FROM weeks GROUP BY cohort_week))
SELECT g.cohort_week, week_offset, cohort_size, count(user_id) AS n_active, count(user_id) / cohort_size AS retention
FROM grid g LEFT JOIN weeks w ON w.cohort_week = g.cohort_week AND week = g.cohort_week + 7 * week_offset
GROUP BY 1, 2, 3"""

_SPELLS = f"""{FEATURES},
    spell_days AS (
        SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY day)::INTEGER AS spell_no FROM (
            SELECT *, coalesce(day_no - lag(day_no) OVER (PARTITION BY user_id ORDER BY day) > 14, true)::INTEGER
                      AS opens
            FROM daily JOIN calendar USING (part, day))),
    spells AS (
        SELECT user_id, spell_no, min(day) AS first_day, max(day) AS last_day, count(*) AS n_active_days,
               sum(n_submits)::BIGINT AS n_submits,
               CASE WHEN spell_no < max(spell_no) OVER (PARTITION BY user_id) THEN 'returned'
                    WHEN min(days_after) >= 14 THEN 'churned' ELSE 'open' END AS outcome
        FROM spell_days GROUP BY user_id, spell_no)"""

ACTIVITY_SPELLS = f"WITH {_SPELLS} SELECT * FROM spells"

SURVIVAL_CURVE = f"""WITH {_SPELLS},
    lives AS (
        SELECT date_trunc('month', first_day)::DATE AS cohort_month, (last_day - first_day)::INTEGER AS duration_days,
               outcome
        FROM spells WHERE spell_no = 1)
SELECT *, product(1 - n_churned / n_at_risk) OVER (PARTITION BY cohort_month ORDER BY duration_days) AS survival
FROM (
    SELECT cohort_month, duration_days,
           sum(count(*)) OVER (PARTITION BY cohort_month ORDER BY duration_days DESC)::BIGINT AS n_at_risk,
           count(*) FILTER (outcome <> 'open') AS n_churned, count(*) FILTER (outcome = 'open') AS n_censored
    FROM lives GROUP BY cohort_month, duration_days)"""

RETURN_CURVE = f"""WITH {FEATURES},
    waits AS (
        SELECT date_trunc('month', day)::DATE AS month, days_after,
               (lead(day_no) OVER (PARTITION BY user_id ORDER BY day) - day_no)::INTEGER AS back_after
        FROM daily JOIN calendar USING (part, day))
SELECT *, product(1 - n_returned / n_waiting) OVER (PARTITION BY month ORDER BY days_waited) AS still_away FROM (
    SELECT month, days_waited, count(*) AS n_waiting, count(*) FILTER (back_after = days_waited) AS n_returned
    FROM (SELECT DISTINCT month, back_after AS days_waited FROM waits) JOIN waits USING (month)
    WHERE coalesce(back_after, days_after) >= days_waited GROUP BY ALL)"""

STUDY_SESSIONS = f"""WITH {ACTIVITY},
    gaps AS (
        SELECT *, submission_time - lag(submission_time) OVER (PARTITION BY user_id ORDER BY submission_time) AS gap
        FROM learner_activity),
    numbered AS (
        SELECT *, count(CASE WHEN gap > 1800 THEN 1 END) OVER (PARTITION BY user_id ORDER BY submission_time) AS sitting
        FROM gaps)
SELECT user_id, min(submission_time) AS start_time, max(submission_time) AS end_time,
       count(DISTINCT submission_id) AS n_submissions, count(DISTINCT step_id) AS n_tasks,
       count(DISTINCT step_id) FILTER (solved) AS n_solved_tasks
FROM numbered GROUP BY user_id, sitting"""

STEP_DIFFICULTY = f"""WITH {ACTIVITY},
    attempts AS (
        SELECT user_id, step_id, bool_or(solved) AS solved,
               row_number() OVER (PARTITION BY user_id, step_id ORDER BY min(submission_time), submission_id) AS turn
        FROM learner_activity GROUP BY user_id, step_id, submission_id),
    pairs AS (
        SELECT user_id, step_id, count(*) AS n, min(turn) FILTER (solved) AS needed FROM attempts GROUP BY ALL)
SELECT step_id, count(user_id) AS n_learners, coalesce(sum(n), 0)::BIGINT AS n_attempts, count(needed) AS n_solvers,
       count(*) FILTER (needed = 1) AS n_first_try, avg(needed) AS mean_attempts_to_solve
FROM (SELECT DISTINCT step_id FROM course_structure) LEFT JOIN pairs USING (step_id) GROUP BY step_id"""

DROPOUT_STEPS = f"""WITH {FEATURES},
    last_rows AS (
        SELECT user_id, step_id, days_after >= 14 AS has_left FROM learner_activity JOIN calendar USING (day)
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY submission_time DESC, submission_id DESC, step_id DESC) = 1),
    pairs AS (SELECT user_id, step_id, bool_or(solved) AS solved FROM learner_activity GROUP BY ALL)
SELECT step_id, count(*) AS n_learners, count(*) FILTER (has_left) AS n_left,
       count(*) FILTER (has_left AND NOT solved) AS n_left_unsolved, count(*) FILTER (has_left) / count(*) AS leave_rate
FROM pairs LEFT JOIN last_rows USING (user_id, step_id) GROUP BY step_id"""

MODULE_FUNNEL = f"""WITH {ACTIVITY},
    listed AS (
        SELECT course_id, module_position, step_id, coalesce({not_nan("step_cost")} > 0, false) AS graded
        FROM course_structure),
    modules AS (
        SELECT course_id, module_position, count(DISTINCT step_id) FILTER (graded) AS n_graded_steps
        FROM listed GROUP BY ALL),
    progress AS (
        SELECT course_id, module_position, user_id,
               count(DISTINCT step_id) FILTER (graded AND solved) = max(n_graded_steps) AS completed
        FROM (SELECT user_id, step_id, solved FROM learner_activity)
        JOIN listed USING (step_id) JOIN modules USING (course_id, module_position) GROUP BY 1, 2, 3),
    through AS (
        SELECT p.course_id, p.module_position, p.user_id, p.completed,
               bool_and(coalesce(e.completed, false)) AS unbroken
        FROM progress p JOIN modules m ON m.course_id = p.course_id AND m.module_position <= p.module_position
        LEFT JOIN progress e
            ON e.course_id = m.course_id AND e.module_position = m.module_position AND e.user_id = p.user_id
        GROUP BY 1, 2, 3, 4)
SELECT course_id, module_position, n_graded_steps, count(user_id) AS n_started,
       count(*) FILTER (completed) AS n_completed, count(*) FILTER (unbroken) AS n_completed_through
FROM modules LEFT JOIN through USING (course_id, module_position) GROUP BY ALL"""

GRADEBOOK_RECONCILIATION = f"""WITH {ACTIVITY},
    earned AS (
        SELECT user_id, sum(best) AS log_points
        FROM (SELECT user_id, step_id, max(coalesce(score, 0)) AS best FROM learner_activity GROUP BY ALL)
        GROUP BY user_id),
    booked AS (SELECT user_id, {not_nan("total")} AS gradebook_points, true AS is_booked FROM gradebook)
SELECT user_id, log_points, gradebook_points,
       CASE WHEN is_booked IS NULL THEN 'not_in_gradebook' WHEN gradebook_points IS NULL THEN 'no_total'
            WHEN log_points IS NULL THEN 'no_activity' WHEN abs(gradebook_points - log_points) <= 1e-6 THEN 'match'
            WHEN gradebook_points > log_points THEN 'gradebook_higher' ELSE 'log_higher' END AS verdict
FROM earned FULL JOIN booked USING (user_id) WHERE user_id NOT IN (SELECT user_id FROM course_admins)"""

CERTIFICATE_PROGRESS = f"""WITH {ACTIVITY},
    day_bests AS (SELECT user_id, step_id, day, max(greatest(score, 0)) AS best FROM learner_activity GROUP BY ALL),
    bests_so_far AS (
        SELECT d.user_id, d.day, step_id, max(best) AS best
        FROM (SELECT DISTINCT user_id, day FROM day_bests) d
        JOIN day_bests b ON b.user_id = d.user_id AND b.day <= d.day
        GROUP BY ALL),
    standing AS (SELECT user_id, day, sum(best) AS points FROM bests_so_far GROUP BY ALL)
SELECT *, coalesce(day = min(CASE WHEN points >= 79.999999 THEN day END) OVER (PARTITION BY user_id), false)
          AS reached_today
FROM standing"""

CERTIFICATE_FORECAST = f"""WITH standings AS (
    SELECT user_id, max(points) AS points,
           max(points) - coalesce(max(points) FILTER (day <= {CHECKPOINT} - 14), 0) AS recent_points
    FROM ({CERTIFICATE_PROGRESS}) WHERE day <= {CHECKPOINT} GROUP BY user_id)
SELECT *, CASE WHEN recent_points > 1e-9 THEN ceil((79.999999 - points) * 14 / recent_points)::BIGINT END AS days_to_go
FROM standings WHERE points < 79.999999"""
