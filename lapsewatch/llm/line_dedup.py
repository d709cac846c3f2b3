"""Remove boilerplate lines that occur on many distinct sites, using only built-in DataFrame functions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from lapsewatch.llm.staging import store
from lapsewatch.operators.skew import join_skewed

_WHITE_SPACE = " \t\x0b\x0c\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_SAFE_ERRORS = 8


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    site: Column | str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove from `text` all occurrences of lines that appear on at least `min_sites` distinct sites.

    Returns all rows and columns, with the cleaned `text`, `n_lines` (before cleaning) and `n_lines_removed`;
    existing columns with those names are replaced. Lines are split on line feeds and trimmed for comparison. Blank
    lines are kept, and repeats within a site count once. Null sites are not counted, but their documents are still
    cleaned. Null text stays null and has zero lines; text with all lines removed becomes empty. Ids may be null or
    duplicated: each row is cleaned based on its own text.

    Distinct sites per line hash are estimated with a HyperLogLog sketch of 2**`sketch_bits` registers. Sketches
    merge during aggregation, so even a line on every page costs only one sketch per task. Lines whose estimate is
    near the threshold are counted exactly.
    """
    site = col(site) if isinstance(site, str) else site
    text = col("text").cast("string")
    # Rows share a key only if both id and text match, in which case they produce the same result anyway.
    row_key = struct(xxhash64("doc_id").alias("id"), xxhash64(text).alias("text"))
    lines = split(text, "\n")

    # Compute the keys in a separate select, or Spark would rehash the whole text for every exploded line.
    site_key = when(site.isNotNull(), xxhash64(site))
    exploded_lines = (
        documents.select(
            row_key.alias("row_key"), site_key.alias("site"), lines.alias("lines")
        )
        .select("row_key", "site", posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("line", btrim("line", lit(_WHITE_SPACE)))
    )
    occurrences = store(
        exploded_lines.where(col("line") != "").withColumn("line", unhex(md5("line")))
    )
    removals = store(
        _find_boilerplate_lines(occurrences, min_sites, sketch_bits)
        .groupBy("row_key")
        .agg(collect_set("line_no").alias("gone"))
    )

    removed_indices = removals["gone"]
    n_lines = array_size(lines)
    retained_indices = array_except(sequence(lit(0), n_lines - 1), removed_indices)
    # The single-element outer transform binds the split text to a variable, to avoid splitting it again per line.
    retained_lines = transform(
        array(lines),
        lambda all_lines: transform(retained_indices, lambda i: all_lines[i]),
    )[0]
    output_columns = {
        "text": when(removed_indices.isNull(), text).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_lines": coalesce(n_lines, lit(0)).cast("long"),
        "n_lines_removed": coalesce(array_size(removed_indices), lit(0)).cast("long"),
    }
    cleaned = documents.join(
        removals, row_key == removals["row_key"], "left"
    ).withColumns(output_columns)
    return cleaned.drop(removals["row_key"], removed_indices)


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the `row_key` and `line_no` of every occurrence of a boilerplate line."""
    margin = max(1.0, min_sites * _SAFE_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    line_stats = occurrences.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"),
        count("*").alias("uses"),
    )
    candidate_lines = store(
        line_stats.where(
            (col("sites") >= min_sites - margin) & (col("uses") >= min_sites)
        )
    )
    candidate_occurrences = store(
        join_skewed(occurrences, candidate_lines, ["line"], "uses")
    )

    is_borderline = col("sites") <= min_sites + margin
    borderline = candidate_occurrences.where(is_borderline).drop("sites", "uses")
    exact_counts = borderline.groupBy("line").agg(
        count_distinct("site").alias("sites"), count("*").alias("uses")
    )
    confirmed = join_skewed(
        borderline,
        store(exact_counts.where(col("sites") >= min_sites)),
        ["line"],
        "uses",
    )
    return (
        candidate_occurrences.where(~is_borderline)
        .unionByName(confirmed)
        .select("row_key", "line_no")
    )
