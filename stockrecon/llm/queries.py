"""Named corpus queries: functions of ``(spark, tables_dir)`` over the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.llm.chat import render_conversations
from stockrecon.llm.decontamination import contamination
from stockrecon.llm.exact_duplicates import exact_duplicates
from stockrecon.llm.language_model import score_texts, train
from stockrecon.llm.languages import identify_languages, learn_languages
from stockrecon.llm.mixture import mixture
from stockrecon.llm.near_duplicates import near_duplicates
from stockrecon.llm.repeated_bytes import repeated_bytes
from stockrecon.llm.repeated_passages import repeated_passages
from stockrecon.llm.secrets import find_secrets
from stockrecon.llm.toxicity import learn_lexicon, toxicity, training_sample


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, held: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=2, percent=80)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal texts and name the one that stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources of the documents to the default weights."""
    return mixture(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the benchmark's passages in the documents."""
    return contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate secrets in the documents, also in encoded ones."""
    return find_secrets(_table(spark, tables_dir, "documents"))


def chat_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the conversations that are not the beginning of a longer one."""
    return render_conversations(_table(spark, tables_dir, "conversations"))


def logged_conversation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the conversations of the staff's chat log; turns without number, role or text are left out."""
    turns = _table(spark, tables_dir, "conversation_log").dropna(subset=["turn", "role", "text"])
    return render_conversations(turns).select("conv_id", F.col("n_turns").cast("long").alias("turns"), "text")


# The same texts in DuckDB's dialect: every beginning is written out and compared.
LOGGED_CONVERSATION_TEXTS_SQL = """
WITH said AS (
    SELECT DISTINCT conv_id, turn, role, text
    FROM conversation_log
    WHERE turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL
), logs AS (
    SELECT conv_id, list({'role': role, 'text': text} ORDER BY turn, role, text) AS turns
    FROM said
    GROUP BY conv_id
), beginnings AS (
    SELECT DISTINCT n, sha256(to_json(turns[:n])::VARCHAR) AS digest
    FROM (SELECT turns, unnest(range(1, len(turns))) AS n FROM logs)
), wholes AS (
    SELECT min(conv_id) AS conv_id, len(turns) AS n, sha256(to_json(turns)::VARCHAR) AS digest
    FROM logs
    GROUP BY turns
)
SELECT conv_id, n AS turns,
       array_to_string(list_transform(logs.turns, lambda t: '<|im_start|>' || t.role || chr(10) || t.text
                                                            || '<|im_end|>' || chr(10)), '') AS text
FROM wholes ANTI JOIN beginnings USING (n, digest) JOIN logs USING (conv_id)
"""


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of the documents, learning from two thirds of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = _held_out(3, 1)
    lexicon = learn_lexicon(training_sample(docs, labels.where(~held_out)))
    return toxicity(docs, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "weight",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of the documents, learning from four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _held_out(5, 0)
    return identify_languages(docs, learn_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the passages of 50 or more words that an earlier document has already."""
    return repeated_passages(_table(spark, tables_dir, "documents"))


def repeated_document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the strings of 400 or more bytes that occur twice or more in all documents."""
    return repeated_bytes(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "spans"
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the documents by a language model learned from four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _held_out(5, 1)
    return score_texts(docs, train(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
