"""Queries that run each corpus operator on the full tables in a data directory, returning digests of large outputs.

The directory contains `documents`, `benchmark`, `labels`, `conversations` and `embeddings` as `<name>.parquet`. Where
a result can be expressed in plain SQL, a constant next to the query holds an unoptimized DuckDB reference query.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    log,
    lower,
    lpad,
    octet_length,
    replace,
    sha2,
)

from halfstar.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    decode_conversations,
)
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.documents import is_held_out, whole_text
from halfstar.llm.fill_in_middle import apply_fim, invert_fim
from halfstar.llm.hard_negatives import mine_hard_negatives
from halfstar.llm.impact_search import top_inner_products
from halfstar.llm.jaccard_join import JaccardJoin
from halfstar.llm.language import fit_language_model
from halfstar.llm.line_dedup import remove_repeated_lines
from halfstar.llm.packing import PRETRAINING_LIMITS, explode_segments, pack_documents
from halfstar.llm.quality import score_quality
from halfstar.llm.sharding import document_size, shard_documents
from halfstar.llm.simhash import near_duplicate_groups
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from halfstar.llm.vectors import quantize
from halfstar.storage.publish import OutputFolder


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 16 shards of roughly equal byte size and return each document's shard assignment.

    Documents are clustered by length, line length and proportion of non-ASCII bytes. All three are derived from the
    text, so identical texts are co-located regardless of their source.
    """
    text, size = whole_text(), document_size()
    n_lines = size - octet_length(replace(text, lit("\n")))
    dimensions = [
        log(size),
        log(size / greatest(n_lines, lit(1))),
        (length(text) + 1) / size,
    ]
    sharding = shard_documents(
        read_corpus_table(spark, data_dir, "documents"), dimensions, n_shards=16
    )
    return sharding.write(
        OutputFolder.given_or_new(spark, output_dir, "shards").path
    ).select(
        "doc_id",
        size.alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


CONTAMINATION_SQL = r"""
    WITH split AS (
        SELECT kind, id, row_number() OVER () AS row_no, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM (
            SELECT 'document' AS kind, doc_id AS id, text FROM documents
            UNION ALL SELECT 'item', item_id, text FROM benchmark
        )
    ),
    texts AS MATERIALIZED (SELECT *, len(words) AS n_words FROM split),
    windows AS (
        SELECT id::VARCHAR AS item_id, least(n_words, 13) AS width,
            unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(n_words - 12, 1) + 1)]) AS gram
        FROM texts WHERE kind = 'item' AND n_words > 0
    ),
    grams AS (
        SELECT row_no, unnest(range(1, n_words - width + 2)) AS first,
            unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, n_words - width + 2)]) AS gram
        FROM texts, (SELECT DISTINCT width FROM windows) WHERE kind = 'document'
    ),
    hits AS (
        SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
        FROM (SELECT row_no, item_id, unnest(range(first, first + width)) AS word FROM grams JOIN windows USING (gram))
        GROUP BY row_no
    )
    SELECT id AS doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(list_count(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
        coalesce(20 * n_hit >= n_words, false) AS contaminated
    FROM texts LEFT JOIN hits USING (row_no) WHERE kind = 'document'
"""


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a digest of the matched items, and a contamination flag."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read back each one's offset, token count and checksum."""
    path = OutputFolder.given_or_new(spark, output_dir, "tokens").path
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(WORD_TOKENIZER),
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position and checksum of each segment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return explode_segments(
        pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER), PRETRAINING_LIMITS)
    ).drop("ids")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = fit_language_model(docs.filter(~is_held_out())).identify(
        docs.select("doc_id", "text")
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


CHAT_DIGESTS_SQL = r"""
    WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
    joined AS (
        SELECT conv_id, count(*) AS n_turns,
            string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS transcript,
            coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS loss_text
        FROM turns GROUP BY conv_id
    )
    SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256,
        length(loss_text) AS loss_chars, sha256(loss_text) AS loss_sha256,
        length(transcript) + n_turns * (length('<turn><says></turn>') - 2)
            + len(regexp_extract_all(transcript, '\\|<turn>|<says>|</turn>|<\|endoftext\|>')) AS formatted_chars
    FROM joined
"""


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `chat_round_trip` on the `conversations` table."""
    return chat_round_trip(read_corpus_table(spark, data_dir, "conversations"))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Tokenize and decode each conversation, and return digests of its turns and of the text under the loss mask."""
    template = ChatTemplate.for_tokenizer(get_tokenizer_path(BYTE_TOKENIZER))
    return digest_conversations(
        decode_conversations(
            format_conversations(turns, template, loss_on_end=False), template
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the held-out third."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(docs, labels.filter(~is_held_out()))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 20
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantized inner product, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding", 64)
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


DEDUPLICATED_LINES_SQL = """
    WITH lines AS MATERIALIZED (
        SELECT *, trim(raw, ' ' || chr(9) || chr(13)) AS line, length(line) AS size
        FROM (
            SELECT doc_id, unnest(parts) AS raw, generate_subscripts(parts, 1) AS line_no
            FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
        )
    ),
    repeats AS (
        SELECT DISTINCT a.doc_id, a.line_no, true AS goes
        FROM (SELECT *, unnest([size - 1, size, size + 1]) AS near_size FROM lines WHERE size > 0) a
        JOIN lines b ON b.size = a.near_size AND (b.doc_id, b.line_no) < (a.doc_id, a.line_no)
        WHERE a.line = b.line OR list_bool_or([
            left(a.line, head) = left(b.line, head)
            AND right(a.line, greatest(a.size, b.size) - head - 1) = right(b.line, greatest(a.size, b.size) - head - 1)
            FOR head IN range(greatest(a.size, b.size))
        ])
    )
    SELECT doc_id,
        CASE WHEN text IS NOT NULL
            THEN coalesce(string_agg(raw, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '')
        END AS text,
        count(*) FILTER (size > 0) AS n_lines, count(goes) AS n_removed
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id, line_no)
    GROUP BY doc_id, documents.text
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus from each document."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


HARD_NEGATIVES_SQL = """
    WITH vectors AS (
        SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scores AS MATERIALIZED (
        SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS is_alike,
            list_inner_product(a.vector, v.vector)::BIGINT AS score
        FROM vectors a JOIN vectors v ON a.vec_id <> v.vec_id WHERE a.vec_id % 100 = 0
    ),
    positives AS (
        SELECT * FROM scores WHERE is_alike
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
    )
    SELECT anchor_id, p.vec_id AS positive_id,
        (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
        n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
    FROM positives p JOIN scores n USING (anchor_id)
    WHERE NOT n.is_alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
    QUALIFY rank <= 10
"""


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `training_triples` on the `embeddings` table."""
    return training_triples(read_corpus_table(spark, data_dir, "embeddings"))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine 5 positives for every 100th embedding, each with 10 hard negatives at 30-90% of the positive's score."""
    vectors = embeddings.withColumn("vector", quantize("embedding", 256))
    return mine_hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors)


JACCARD_GROUPS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
        FROM split WHERE len(words) > 0
    ),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (
            SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
            FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
        )
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
    ),
    reached AS (SELECT doc_id, doc_id AS a FROM documents UNION SELECT doc_id, b FROM reached JOIN links USING (a))
    SELECT doc_id, n_shingles, min(a) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 4-word shingle count and the smallest id in its connected component.

    Two documents are connected if their Jaccard similarity is at least 0.85.
    """
    jaccard_join = JaccardJoin(shingle_words=4, threshold=Fraction(85, 100))
    return jaccard_join.groups(read_corpus_table(spark, data_dir, "documents"))


INFILLING_DIGESTS_SQL = """
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
            len(units) AS n, [('0x' || sha256('1:' || doc_id)[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
        FROM documents
    ),
    cut AS (
        SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
            CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn
    ),
    pieces AS (
        SELECT *, coalesce(array_to_string(units[:low], ''), '') AS prefix,
            coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
            coalesce(array_to_string(units[high + 1:], ''), '') AS suffix
        FROM cut
    )
    SELECT doc_id, n, form,
        CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
        CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
        sha256(CASE form
            WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
            WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
            ELSE whole
        END) AS output_sha256,
        sha256(whole) AS restored_sha256
    FROM pieces
"""


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform and return the split points and digests of output and restored text."""
    fim_df = apply_fim(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return invert_fim(fim_df.drop("text")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        *(sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")),
    )
