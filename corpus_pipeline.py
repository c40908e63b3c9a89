"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, whatever their names. Every stage processes texts of any length without truncation and
returns empty output for empty input. To run as a resumable job that persists each stage's output:

    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, struct, when

from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.documents import is_held_out
from halfstar.llm.language import fit_language_model
from halfstar.llm.line_dedup import remove_repeated_lines
from halfstar.llm.packing import PRETRAINING_LIMITS, explode_segments, pack_documents
from halfstar.llm.queries import read_corpus_table
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.tokens import BYTE_TOKENIZER, get_tokenizer_path
from halfstar.session import build_session
from halfstar.storage.publish import OutputFolder, Version
from halfstar.storage.scratch import (
    materialize,
    detach_from_scope,
    release,
    scratch_scope,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop texts that match no known language.

    Drops texts that are null, empty, contain no letters, or score poorly for their best-matching language. If there are
    no training labels, all texts are dropped with a warning. Duplicate rows are kept or dropped together.
    """
    return fit_language_model(docs.filter(~is_held_out())).keep_identified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update `n_chars`. Drop documents whose lines are all removed.

    Null, empty and blank texts have no lines to remove and are kept. A duplicated line is kept in the document with the
    smallest id (nulls last). Duplicate rows count as one document and are kept or dropped together.
    """
    other_cols = struct("*").dropFields("text")
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", other_cols.alias("rest"))
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("rest.n_chars"))
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    return filtered_df.select(
        *(
            updated_cols.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates: the document with the smallest id.

    Texts are compared as this stage receives them. Null, empty and blank texts form one cluster; null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts are kept, as are all texts if the benchmark is empty. Duplicates are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids and their position in a 2,048-token sequence.

    A null or empty text yields only the EOS token, long texts are split into segments, and duplicates are each packed.
    """
    return explode_segments(
        pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER), PRETRAINING_LIMITS)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            result_df = detach_from_scope(materialize(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result_df
    return docs


def publish(
    spark: SparkSession, sf_dir: str, output: OutputFolder
) -> dict[str, Version]:
    """Like `run`, but publish each stage's output as the table `rows` in a subdirectory named after the stage.

    A stage is skipped if its latest version was built from the same inputs, so an interrupted run resumes at the
    first incomplete stage. If the documents, the benchmark or the tokenizer have changed, all stages are rerun.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    versions = {}
    lineage = [
        _table_files_checksum(read_corpus_table(spark, sf_dir, name))
        for name in ("documents", "benchmark")
    ]
    lineage.append(
        hashlib.sha256(
            Path(get_tokenizer_path(BYTE_TOKENIZER)).read_bytes()
        ).hexdigest()
    )
    for name, stage in STAGES:
        version = (output / name).latest()
        if version is None or version.notes["made_from"] != lineage:
            with scratch_scope():
                version = (output / name).publish(
                    {"rows": stage(spark, docs, sf_dir)}, {"made_from": lineage}
                )
        docs, lineage, versions[name] = (
            version.table("rows"),
            [*lineage, version.name],
            version,
        )
    return versions


def _table_files_checksum(df: DataFrame) -> int | None:
    """Return a checksum of the paths, sizes and modification times of a table's data files."""
    hashes_df = df.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    )
    return hashes_df.toDF("stamp").distinct().agg(bit_xor("stamp")).first()[0]


def main(arguments: list[str] | None = None) -> None:
    """Publish all stages and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result; name it again to resume"
    )
    options = parser.parse_args(arguments)
    spark = build_session()
    for name, version in publish(
        spark, options.corpus, OutputFolder(spark, options.output)
    ).items():
        print(f"{name}: {version.row_counts['rows']} rows in {version.path}/rows")


if __name__ == "__main__":
    main()
