"""Exact and near-duplicate line removal by edit distance, using only built-in Spark functions.

Two lines are within `k` edits if and only if `k` gaps can be marked in each, with a character deleted at some of the
gaps, so that both reduce to the same text with the same gaps (Bocek, Hunt and Stiller, 2007). Each such deletion
variant is hashed into a key. The key includes the gap positions, so all lines that share it are near-duplicates. Each
line is therefore verified only against the earliest in its group, which avoids an all-pairs comparison.

Two lossless steps reduce the number of variants. Exact duplicates are removed first. Then, since `k` edits leave one
of a line's `k + 1` segments intact, lines that share no segment with another line are pruned from the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    first,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from halfstar.llm.documents import document_key
from halfstar.llm.tasks import shuffle_cleanup
from halfstar.operators.joins import join_evenly, lookup_join, selective_lookup_join
from halfstar.operators.ranking import add_row_number
from halfstar.operators.sizing import shuffle_partitions, repartition_to_cores
from halfstar.storage.scratch import materialize, release

MAX_EDITS = 1

# Lines are split into chunks ("runs") of this many characters, so that a long line is spread across tasks.
_RUN_CHARS = 4096


def remove_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines` (the original count) and `n_removed`.

    A line is removed if any earlier line in `docs`, retained or not, is identical or within `max_edits` character
    insertions, deletions or substitutions, regardless of line length. Lines are split on LF and compared after trimming
    spaces, tabs and CR. A line of `n` characters has about `(2n) ** max_edits` variants, so values above 1 are only
    practical for short lines.

    Lines are ordered by `doc_id` (nulls last), then by position in the text. Blank lines are retained but not counted,
    null text stays null, and no rows are dropped. Rows with the same id and text are treated as one document and get
    the same result. Empty input gives empty output. Existing columns with the output names are overwritten. Texts are
    never truncated.
    """
    with shuffle_cleanup(docs.sparkSession):
        retained_df = _lines_to_keep(
            docs.select(document_key().alias("key"), "text"), max_edits
        )

    # Wrap the split in a generator so it is evaluated once per row rather than once per reference.
    df = lookup_join(
        docs.select(document_key().alias("key"), struct("*").alias("row")),
        retained_df,
        "key",
    ).select(
        "row",
        coalesce("line_nos", array()).alias("line_nos"),
        explode(array(split("row.text", "\n"))).alias("lines"),
    )
    blanks = array_compact(
        transform("lines", lambda line, line_no: when(_trim_line(line) == "", line_no))
    )
    df = df.withColumn("blanks", blanks)
    output_lines = transform(
        sort_array(concat("line_nos", "blanks")), lambda line_no: col("lines")[line_no]
    )
    n_lines = coalesce(array_size("lines") - array_size("blanks"), lit(0)).cast(
        "bigint"
    )
    results = {
        "text": array_join(output_lines, "\n"),
        "n_lines": n_lines,
        "n_removed": n_lines - size("line_nos"),
    }
    columns = [
        results.pop(name.lower(), col("row")[name]).alias(name) for name in docs.columns
    ]
    return df.select(
        *columns, *(result.alias(name) for name, result in results.items())
    )


def _lines_to_keep(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return, for each document `key`, the `line_nos` that don't duplicate an earlier line."""
    line = col("line")
    segments = _segment_keys(max_edits)
    distinct_lines = materialize(
        repartition_to_cores(texts)
        .select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", _trim_line(line))
        .filter(line != "")
        .withColumn("length", F.length(line))
        .select(
            unhex(md5(line)).alias("digest"),
            struct("key", "line_no").alias("place"),
            segments.alias("keys"),
        )
        .groupBy("digest")
        .agg(F.min("place").alias("place"), first("keys").alias("segments"))
        .select("place.*", "segments")
    )
    candidates = _find_candidate_lines(distinct_lines, texts)
    variants = _deletion_variants(candidates, max_edits)
    near_duplicates = materialize(
        _verify_near_duplicates(variants, candidates, max_edits)
    )
    release(variants, candidates)
    deduped_df = distinct_lines.join(near_duplicates, ["key", "line_no"], "anti")
    retained_df = materialize(
        deduped_df.groupBy("key").agg(collect_list("line_no").alias("line_nos"))
    )
    release(distinct_lines, near_duplicates)
    return retained_df


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys by hashing `line`'s segments and the substrings a near-duplicate's segments could match.

    Only near-duplicates of equal or shorter length are considered. At least one intact segment has no more edits on
    either side than it has segments on that side, which bounds its shift (Li, Deng, Wang and Feng, 2011).
    """
    keys = []
    for length_diff in range(max_edits + 1):
        length = f"(length - {length_diff})"
        for n_before in range(max_edits + 1):
            n_after = max_edits - n_before
            start, end = (
                f"int(bigint({length}) * {boundary} div {max_edits + 1})"
                for boundary in (n_before, n_before + 1)
            )
            for shift in range(
                max(-n_before, length_diff - n_after),
                min(n_before, length_diff + n_after) + 1,
            ):
                keys.append(
                    f"xxhash64({length}, {n_before}, substring(line, {start} + {shift + 1}, {end} - {start}))"
                )
    return array_distinct(array(*map(expr, keys)))


def _find_candidate_lines(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `key`, `line_no` and `line` for lines that may have a near-duplicate, numbered in order as `line_id`."""
    segments = distinct_lines.select(
        "key", "line_no", explode("segments").alias("segment")
    )
    shared_segments = materialize(
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    matches = lookup_join(segments, shared_segments, "segment", "semi")
    line_nos_by_doc = materialize(
        matches.groupBy("key").agg(collect_set("line_no").alias("line_nos"))
    )
    lines = (
        selective_lookup_join(texts, line_nos_by_doc, "key")
        .select("key", "line_nos", explode(array(split("text", "\n"))).alias("lines"))
        .selectExpr(
            "key",
            "inline(transform(line_nos, line_no -> struct(line_no, lines[line_no]))) AS (line_no, line)",
        )
        .withColumn("line", _trim_line(col("line")))
    )
    candidates = materialize(lines.distinct())
    numbered_df = add_row_number(candidates, ["key", "line_no"], "line_id")
    release(shared_segments, line_nos_by_doc, candidates)
    return numbered_df


def _deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return each line's variant hashes, with the number of characters before the first gap and after the last.

    A string's hash is the XOR of its (position, character) hashes. A deletion shifts all later characters left by one,
    so a single cumulative XOR from the end of the line gives the hash delta of every deletion without building the
    variant strings. A newline is appended as a sentinel for the gap after the last character. Long lines are processed
    in independent chunks, each joined with the XOR of the line's other chunks.
    """

    def char_hash_expr(n_deleted: int) -> str:
        return f"xxhash64(position - {n_deleted}, character)"

    def explode_chars(df: DataFrame) -> DataFrame:
        repartitioned_df = df.repartition(
            shuffle_partitions(lines.sparkSession), *chunk_keys
        )
        chars_df = repartitioned_df.selectExpr(
            "*", "posexplode(split(run, '')) AS (in_run, character)"
        )
        return chars_df.selectExpr(
            "*", f"run_no * {_RUN_CHARS} + in_run AS position"
        ).drop("run", "in_run")

    chunk_keys = ["line_id", "run_no"]
    shift_deltas = [
        f"{char_hash_expr(n)} ^ {char_hash_expr(n + 1)}" for n in range(max_edits)
    ]
    chunk_array = regexp_extract_all(
        concat("line", lit("\n")), lit(f"(?s).{{1,{_RUN_CHARS}}}"), 0
    )
    chunks = lines.withColumn("length", F.length("line")).select(
        "line_id", "length", posexplode(chunk_array)
    )
    chunks = chunks.toDF("line_id", "length", "run_no", "run")
    line_window = "PARTITION BY line_id ORDER BY run_no DESC"
    chunk_window = "PARTITION BY line_id, run_no ORDER BY position DESC"
    running_frame = "ROWS UNBOUNDED PRECEDING"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    cross_chunk_xors = materialize(
        explode_chars(chunks.filter(f"length >= {_RUN_CHARS}"))
        .groupBy(*chunk_keys)
        .agg(
            *(
                expr(f"bit_xor({term}) AS own{n}")
                for n, term in enumerate([*shift_deltas, char_hash_expr(0)])
            )
        )
        .selectExpr(
            *chunk_keys,
            f"bit_xor(own{max_edits}) OVER ({line_window} {full_frame}) ^ own{max_edits} AS other_runs",
            *(
                f"bit_xor(own{n}) OVER ({line_window} {running_frame}) ^ own{n} AS later_runs{n}"
                for n in range(max_edits)
            ),
        )
    )
    deletion_deltas = (
        f"bit_xor({delta}) OVER ({chunk_window} {running_frame}) ^ {char_hash_expr(n + 1)} ^ nvl(later_runs{n}, 0)"
        for n, delta in enumerate(shift_deltas)
    )
    gaps = explode_chars(join_evenly(chunks, cross_chunk_xors, chunk_keys)).selectExpr(
        "line_id",
        "length",
        "position",
        f"bit_xor({char_hash_expr(0)}) OVER ({chunk_window} {full_frame}) ^ nvl(other_runs, 0) AS variant",
        f"array({', '.join(deletion_deltas)}) AS changes",
    )
    variants = gaps.selectExpr(
        "*", "0 AS n_deleted", "position AS head", "length - position AS tail"
    )
    for n_gaps in range(max_edits):
        if n_gaps:
            variants = variants.join(gaps.drop("variant"), "line_id").filter(
                "position >= length - tail"
            )
        variants = (
            variants.selectExpr("*", "explode(array(0, 1)) AS deletes")
            .filter("position + deletes <= length")
            .selectExpr(
                "line_id",
                f"variant ^ deletes * changes[n_deleted] ^ xxhash64({-1 - n_gaps}, position - n_deleted) AS variant",
                "n_deleted + deletes AS n_deleted",
                "head",
                "length - position - deletes AS tail",
            )
        )
    result_df = materialize(variants.select("line_id", "variant", "head", "tail"))
    release(cross_chunk_xors)
    return result_df


def _verify_near_duplicates(
    variants: DataFrame, lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return `key` and `line_no` of the lines confirmed to be within `max_edits` of a variant group's earliest line.

    The prefix and suffix outside the gaps are only compared for equality, since Spark's `levenshtein` is quadratic.
    """
    earliest_by_variant = materialize(
        variants.groupBy("variant")
        .agg(F.min("line_id").alias("earliest_id"), F.max("line_id").alias("latest_id"))
        .filter("earliest_id < latest_id")
        .drop("latest_id")
    )
    pairs = materialize(
        lookup_join(variants, earliest_by_variant, "variant", "inner")
        .filter("line_id > earliest_id")
        .groupBy("line_id", "earliest_id")
        .agg(expr("max_by(struct(head, tail), head + tail) AS outside"))
        .select("line_id", "earliest_id", "outside.*")
    )
    release(earliest_by_variant)
    pairs = lookup_join(
        pairs,
        lines.selectExpr("line_id AS earliest_id", "line AS earlier"),
        "earliest_id",
        "inner",
    )
    substrings = ", ".join(
        f"substring({name}, head + 1, length({name}) - head - tail)"
        for name in ("line", "earlier")
    )
    return (
        join_evenly(pairs, lines, "line_id", "inner")
        .filter(
            "left(line, head) = left(earlier, head) AND right(line, tail) = right(earlier, tail)"
        )
        .filter(
            f"length(earlier) >= head + tail AND levenshtein({substrings}, {max_edits}) >= 0"
        )
        .select("key", "line_no")
    )
