"""The corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_repeats, fingerprints, line_dedup, page_text, passages, piece_codec, quality, sentence_pieces, shingle_join, source_mix, token_alignment, token_counts, token_files, word_runs
from vitrine.session import run_dir

# A model's window; longer documents are marked.
TOKEN_LIMIT = 4096
# Id that ends each document in token files.
DOCUMENT_END = 2


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many SentencePiece tokens each document has, and which documents exceed a model's window."""
    return token_counts.count_tokens(read_documents(spark, tables_dir), sentence_pieces.default_model(), TOKEN_LIMIT)


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to token files and list what the files hold, with checksums."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_dir(spark, "token_files")
    token_files.write_token_files(read_documents(spark, tables_dir), tokenizer, DOCUMENT_END, folder)
    held = token_files.read_token_files(spark, folder)
    return held.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to, to compare encoders."""
    encoded = piece_codec.encode_documents(read_documents(spark, tables_dir), sentence_pieces.default_model())
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that three or more documents share, except from the last of them, with a digest of what is left."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    index = line_dedup.LineIndex(spark, run_dir(spark, "line_index"))
    index.insert(docs)
    kept = line_dedup.drop_repeated_lines(docs, index)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes."""
    mixed = source_mix.mix_sources(read_documents(spark, tables_dir), run_dir(spark, "source_mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document's text and say which documents the quality rules keep."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = quality.judge_documents(read_documents(spark, tables_dir), labels, run_dir(spark, "quality"))
    return judged.drop("stratum", "n_lines", "n_capitals")


def fingerprint_document_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of half-replaced versions, to see how well likeness tells edits apart."""
    signed = fingerprints.fingerprint_edits(read_documents(spark, tables_dir))
    edited = F.sha2("edited", 256).alias("edited_sha256")
    return signed.select("doc_id", "n_chars", edited, "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose 4-word shingles are equal to 85 percent or more."""
    return shingle_join.link_similar(read_documents(spark, tables_dir), run_dir(spark, "shingle_join"))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove strings of 50 bytes and more that an earlier document holds too, with a digest of what is left."""
    done = byte_repeats.remove_repeated_bytes(read_documents(spark, tables_dir), run_dir(spark, "byte_repeats"))
    n_removed = (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed")
    return done.select("doc_id", "n_bytes", n_removed, F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def remove_copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 20 words and more that were written before, with a digest of what is left."""
    done = passages.remove_repeated_passages(read_documents(spark, tables_dir), run_dir(spark, "passages"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["n"]).alias("n_removed")
    return done.select("doc_id", "n_words", n_removed, F.sha2("kept", 256).alias("kept_sha256"))


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of words of each document, with digests of all runs and of the collapsed text."""
    done = word_runs.collapse_runs(docs)
    # The greatest length first, then the smallest start and period.
    ordered = F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"]))
    longest = F.array_max(ordered)
    listed = F.transform("runs", lambda run: F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")))
    found = done.withColumns({"longest": longest, "listed": F.array_join(F.transform(listed, lambda run: F.concat(run, F.lit("\n"))), "")})
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in each document, and how usual the matches are."""
    files = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), sentence_pieces.default_model()
    aligned = token_alignment.align_tokens(read_documents(spark, tables_dir), *files, run_dir(spark, "token_alignment"), digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, one line a block, without menus, adverts, comments and the like."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    texts = page_text.extract_main_text(pages, page_text.train_trees(spark, run_dir(spark, "page_text")))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
