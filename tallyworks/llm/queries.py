"""Named queries over a corpus directory. Each applies one operator to a full table and summarizes the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import (
    best_fit,
    chat_trees,
    decontamination,
    html_text,
    jaccard_join,
    lexical_search,
    licenses,
    manifest,
    packing,
    pii,
    quality,
    secret_scan,
    toxicity,
)
from tallyworks.llm.digests import digest_parts
from tallyworks.llm.license_templates import CORE_PHRASES
from tallyworks.llm.pii_candidates import CERTAIN_KINDS
from tallyworks.llm.tables import load, load_texts


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document chunk in 2,048-token sequences, with a checksum of its token IDs."""
    return packing.pack_documents(load_texts(spark, data_dir)).select(
        *packing.PLACEMENT_COLUMNS
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through prefix trees, then hash each one's turns and the text included in the loss."""
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = chat_trees.read_conversations(chat_trees.build_trees(turns)).select(
        "conv_id",
        "part_start",
        _array_size("turns").alias("n_turns"),
        F.array_join(turn_texts, "").alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.col("loss_text").alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    return digest_parts(parts, "conv_id", "part_start")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's core license phrase positions and labels, all matched labels, and highest score."""
    scanned = licenses.scan_licenses(load_texts(spark, data_dir))
    core_matches = F.filter(
        "matches", lambda match: match["template"] < len(CORE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _array_size(core_matches).alias("n_base"),
        F.array_min(core_matches["start"]).alias("first_word"),
        F.array_max(core_matches["start"]).alias("last_word"),
        _join_sorted_distinct(core_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.9."""
    return jaccard_join.find_similarity_groups(
        load_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its emails, IP addresses, cards and phones."""
    return _summarize_spans(
        pii.find_personal_data(load_texts(spark, data_dir)), CERTAIN_KINDS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and whether it passes all rules."""
    essential_rule_names = F.array(
        *[F.lit(rule.name) for rule in quality.ESSENTIAL_RULES]
    )
    return quality.evaluate_quality(load_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", essential_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    overlaps = decontamination.find_overlaps(
        load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 25% `held_out` split."""
    docs = load_texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train_toxicity(
        docs, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    pages = html_text.extract_main_text(load_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's suspected secret spans, with counts and a digest of its known-format credentials."""
    return _summarize_spans(
        secret_scan.find_secrets(load_texts(spark, data_dir)), secret_scan.PATTERN_KINDS
    )


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document placements from best-fit packing into 4,096-token sequences. Only longer documents are split."""
    return best_fit.pack_best_fit(load_texts(spark, data_dir)).select(
        *best_fit.PLACEMENT_COLUMNS
    )


def manifest_audit(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each document's Merkle manifest entry, a digest of its proof, and whether it is intact in `replica`."""
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    audited = (
        manifest.build_manifest(docs)
        .verify(replica)
        .withColumn("proof_sha256", F.sha2(siblings, 256))
    )
    return audited.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    return lexical_search.search(
        load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def _summarize_spans(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *[_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("bigint")


def _join_sorted_distinct(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")
