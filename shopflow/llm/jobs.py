"""The operators applied to whole tables: each job takes ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` and the other tables. Tokenizer files
are looked up in the folder that ``TOKENIZER_DIR`` names unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.best_fit import document_pieces, place_pieces
from shopflow.llm.exact_duplicates import exact_duplicates as find_exact_duplicates
from shopflow.llm.main_text import page_texts as extract_page_texts
from shopflow.llm.mixing import sample_counts
from shopflow.llm.near_duplicates import near_duplicates as find_near_duplicates
from shopflow.llm.ngram_scores import ngram_scores as score_ngrams
from shopflow.llm.packing import pack_documents
from shopflow.llm.phrases import collocations
from shopflow.llm.pseudonyms import pseudonymize
from shopflow.llm.quality import fit_quality_model, score_quality
from shopflow.llm.token_counts import token_counts as count_tokens
from shopflow.llm.top_matches import top_matches


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the 2048-token training sequences."""
    packed = pack_documents(_table(spark, data_dir, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, repeats counted."""
    mixed, new = sample_counts(_table(spark, data_dir, "documents"))
    size, copies = F.col(new["size"]), F.col(new["copies"])
    return mixed.select("doc_id", size.alias("size"), F.col(new["source_size"]).alias("source_size"),
                        F.col(new["target"]).alias("target"), (size * copies).alias("taken"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates, by two-word shingles, of every document."""
    return find_near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document to be noise or toxic, and whether it is kept."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored, name = score_quality(docs, fit_quality_model(docs, _table(spark, data_dir, "labels")))
    return (scored.select("doc_id", f"{name}.noise", f"{name}.toxic")
            .withColumn("kept", (F.col("noise") <= 0.5) & (F.col("toxic") <= 0.5)))


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = count_tokens(_table(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return find_exact_duplicates(_table(spark, data_dir, "documents"))


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under the n-gram counts of all documents."""
    return score_ngrams(_table(spark, data_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms for its personal data, and how many there are.

    Without ``key`` the one in the environment variable ``PSEUDONYM_KEY`` is used, or an
    openly known one, which links values but protects nobody.
    """
    key = key or os.environ.get("PSEUDONYM_KEY", "public example key")
    changed, name = pseudonymize(_table(spark, data_dir, "documents").select("doc_id", "text"), key)
    return changed.select("doc_id", "text", F.col(name).alias("n_replaced"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_page_texts(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def best_fit_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each whole document, or piece of a long one, lies in as few 2048-token sequences as possible."""
    pieces = document_pieces(_table(spark, data_dir, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most closely."""
    return collocations(_table(spark, data_dir, "documents"))
