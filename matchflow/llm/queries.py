"""Corpus-level reports, one per operator, with counts and digests for comparing runs.

Each takes a SparkSession and the data directory. All except the two ranking queries return one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import byte_bpe
from matchflow.llm.collocations import mine_collocations
from matchflow.llm.columns import split_words
from matchflow.llm.decontamination import find_leaks
from matchflow.llm.inverted_index import build_inverted_index
from matchflow.llm.language_id import UNDETERMINED, fit_dictionaries, identify_languages
from matchflow.llm.lexical_search import RankingConfig, search
from matchflow.llm.license_scan import scan_licenses
from matchflow.llm.license_templates import CORE_PHRASES
from matchflow.llm.quality_rules import LINE_RULES, assess_quality
from matchflow.llm.secret_scan import scan_secrets
from matchflow.llm.sharding import ShardTree, assign_shards
from matchflow.llm.simhash import group_near_duplicates
from matchflow.llm.substring_dedup import remove_repeated_passages
from matchflow.llm.tables import read_benchmark, read_documents, read_labels
from matchflow.llm.toxicity import fit_toxicity, score_toxicity

CORE_SECRET_KINDS = ("assign", "access", "hex")
TOXICITY_THRESHOLD = 0.7


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    leaks_df = find_leaks(_read_texts(spark, data_dir), read_benchmark(spark, data_dir))
    best_match = F.get(
        "leaks",
        F.array_position("leaks.overlap", F.array_max("leaks.overlap")).cast("int") - 1,
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *[
            best_match[name].alias(name)
            for name in (
                "item_id",
                "overlap",
                "cosine",
                "has_answer",
                "first_word",
                "stop_word",
            )
        ],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of 50-word passages in earlier documents, and hash the remaining text."""
    normalized_text = F.concat_ws(" ", split_words(F.col("kept_text")))
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir), window=50)
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth from training. Low-margin predictions are `rejected`."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    )
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    return identify_languages(
        docs, fit_dictionaries(docs.filter("NOT held_out"))
    ).select(
        "doc_id",
        "held_out",
        F.col("best_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement across eight shards, and its shard after scaling out to nine."""
    tree = ShardTree.even(8)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    grown_shard = ShardTree.even(9).place(F.col("doc_id"))["shard"].alias("grown_shard")
    return assign_shards(docs, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
        "region",
        "rack",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks()
    return byte_bpe.decode(
        byte_bpe.encode(_read_texts(spark, data_dir), ranks), ranks
    ).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Build the `n_tokens`, `ids_sha256` and `decoded_sha256` columns for rows that were encoded and decoded."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its removed line counts, and whether it passes the filter."""
    return assess_quality(_read_texts(spark, data_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ],
        *["lost_share", *[f"n_{rule}_lines" for rule in LINE_RULES]],
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint over three-word shingles, and its group at Hamming radius 2."""
    grouped_df = group_near_duplicates(
        _read_texts(spark, data_dir), shingle=3, radius=2
    )
    return grouped_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, both by the three core phrases alone and by all templates."""
    core_spans = F.filter(
        "licenses",
        lambda span: span["template"].isin(*[phrase.name for phrase in CORE_PHRASES]),
    )

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(core_spans).cast("long").alias("n_base"),
        F.array_min(core_spans["first_word"]).alias("first_word"),
        F.array_max(core_spans["first_word"]).alias("last_word"),
        format_labels(core_spans).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.zeroifnull(F.array_max("licenses.score")).alias("score"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as `kind:start:end`, with counts and digests of the core kinds.

    A span covers the full match. `base_values_sha256` hashes the same spans without the key names before their values.
    """
    core_findings = F.filter(
        "findings", lambda finding: finding["kind"].isin(*CORE_SECRET_KINDS)
    )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column, start_field: str = "start") -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding[start_field], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, CORE_SECRET_KINDS),
        F.sha2(format_spans(core_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        F.sha2(format_spans(core_findings, "value_start"), 256).alias(
            "base_values_sha256"
        ),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to five words per language, with at least 100 occurrences each."""
    return mine_collocations(
        read_documents(spark, data_dir),
        min_count=100,
        max_words=5,
        top=2000,
        nested_percent=100,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted class, holding out a third of the labels from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True)
    )
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(docs, read_labels(spark, data_dir).filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-scoring documents for each benchmark item, using its terms as the query."""
    ranking_config = RankingConfig(top=50, k1_tenths=20, b_percent=50)
    return search(
        build_inverted_index(_read_texts(spark, data_dir)),
        read_benchmark(spark, data_dir),
        ranking_config,
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
