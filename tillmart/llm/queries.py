"""Corpus operators with default settings, each exposed as a function of ``(spark, folder)``.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tillmart.errors import ValidationError
from tillmart.llm import (
    best_fit,
    collocations,
    decontamination,
    extraction,
    languages,
    packing,
    quality,
    shards,
    simhash,
    substrings,
    token_counts,
    warc,
)
from tillmart.llm.tokenizing import read_vocabulary
from tillmart.sources import files
from tillmart.sources.formats import read_table
from tillmart.sources.scratch import create_scratch_dir, stash

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT_ID = 50256
TOKEN_LIMIT = 2048

# DuckDB reference query for ``substring_dedup``.
WORDS_OUTSIDE_REPEATS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([
               if(start + 34 <= len(words), array_to_string(words[start:start + 34], ' '), NULL)
               FOR start IN range(1, len(words) + 1)
           ]) AS run
    FROM texts
), repeated AS (
    SELECT run FROM positions GROUP BY run HAVING count(run) > 1
), marked AS (
    SELECT doc_id, place, word,
           count(repeated.run) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0
               AS removed
    FROM positions LEFT JOIN repeated ON repeated.run = positions.run
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one Parquet table of the corpus."""
    return read_table(spark, files.join(folder, f"{table}.parquet"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as binary token shards in training order and read back a row per slot."""
    docs = read(spark, folder, "documents")
    vocabulary = read_vocabulary(TRAINING_TOKENIZER)
    sequences, _ = shards.concatenate_documents(
        docs, vocabulary, END_OF_TEXT_ID, is_stored=True
    )
    shard_rows = shards.write_shards(sequences, create_scratch_dir(spark)).read(spark)
    return shard_rows.withColumn("ids_crc32", crc32("ids")).drop("ids")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans and hash the remaining text."""
    deduped = substrings.remove_repeated_substrings(read(spark, folder, "documents"))
    normalized = trim(
        regexp_replace("text", r"[\x09-\x0D][\x09-\x0D ]*| [\x09-\x0D ]+", " ")
    )
    digest = sha2(coalesce(normalized, lit("")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document quality metrics and flag outliers within each language and source."""
    assessed = quality.assess_quality(read(spark, folder, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    distance = F.round("distance", 6).alias("distance")
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", distance)


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language and its share, holding out 25% from training."""
    docs = read(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = languages.identify_languages(
        docs, languages.train_language_model(docs.filter(~held_out))
    )
    n_languages = size("mixture").alias("n_languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in 1,024-token training sequences."""
    return build_packing_layout(read(spark, folder, "documents"))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_into_pieces(docs, read_vocabulary(TRAINING_TOKENIZER))
    return packing.pack_pieces(packing.with_checksums(pieces).drop("ids"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 2,048-token context limit."""
    docs = read(spark, folder, "documents")
    doc_sizes = token_counts.count_tokens(docs, read_vocabulary(COUNTING_TOKENIZER))
    return doc_sizes.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, using weights trained on pages with article markup."""
    pages = read(spark, folder, "pages")
    texts = extraction.extract_main_text(pages, extraction.train_weights(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items in the documents, with each match's position and word edit count."""
    docs = read(spark, folder, "documents")
    benchmark = read(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives and read them back, failing if an archive is corrupt."""
    archives = warc.write_archives(
        read(spark, folder, "pages"), create_scratch_dir(spark)
    )
    entries = stash(warc.read_archives(archives).drop("payload"))
    if gap := warc.quarantine_log(entries).first():
        raise ValidationError(
            f"{gap.archive} is damaged at byte {gap.offset}: {gap.gap_reason}"
        )
    return entries.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read(spark, folder, "documents"))
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    return collocations.top_collocations(read(spark, folder, "documents"))


def best_fit_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in best-fit packed sequences of up to 2,048 tokens."""
    docs = read(spark, folder, "documents")
    vocabulary = read_vocabulary(TRAINING_TOKENIZER)
    pieces = best_fit.split_documents(docs, vocabulary)
    return best_fit.pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
