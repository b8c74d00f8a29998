"""Cluster near-duplicate documents using MinHash LSH buckets and exact Jaccard verification.

A single bucket may hold a third of the corpus, so all-pairs comparison is avoided:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each bucket's members are compared only with its first member, which connects most clusters.
3. A bucket is resolved once all its members are in one component. Members of unresolved buckets are
   re-bucketed by their rarest shingles, at least one of which any matching pair must share (Xiao
   et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This exact prefix
   filter separates documents that collided because of a shared passage or a common original.
4. The new buckets are compared across components in growing batches of pivots, so each edge found
   eliminates later comparisons between the components it merges.

No candidate pair is lost: each is compared, already connected, or provably below the threshold.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    to_json,
    xxhash64,
)

from marketmill.llm.frames import apply_row_udf, text_or_empty, with_struct_fields
from marketmill.llm.minhash import MinHashConfig
from marketmill.operators.graph import connected_components
from marketmill.operators.joins import salted_join
from marketmill.runtime import materialize, materialize_and_count, scratch_scope, spread
from marketmill.sources.output import OutputFolder

log = logging.getLogger(__name__)

FIRST_PIVOTS, PIVOT_GROWTH = 8, 32


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document
    with that id. ``docs`` is scanned twice, reading only ``doc_id`` and ``text``.

    Text that is null or has no words has no shingles and matches nothing. Rows with a null id are
    not compared and are kept with a null component. Rows that share an id are treated as one
    document with the edges of all their texts. Empty input returns an empty result. Long texts are
    compared untruncated, with their words and shingles encoded as numbers.

    Shingle sets with the same 128-bit digest count as equal. Other edges are verified on full sets.
    """
    output_folder = OutputFolder.scratch(docs.sparkSession)
    with scratch_scope():
        return output_folder.replace_table("groups", _cluster_documents(docs, config))


def _cluster_documents(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    texts = spread(docs.select("doc_id", text_or_empty().cast("binary").alias("text")))
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(
        with_struct_fields(
            texts, apply_row_udf(config.sketch, sketch_schema, "text")
        ).drop("text")
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    canonical = materialize(
        valid_sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    exact_edges = salted_join(
        valid_sketches.select("digest", col("doc_id").alias("source")),
        canonical.withColumnRenamed("doc_id", "target"),
        "digest",
    ).drop("digest")
    members = _find_candidate_buckets(
        materialize(valid_sketches.join(canonical, ["digest", "doc_id"], "left_semi"))
    )
    candidate_texts = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    components = _EdgeSearch(
        config, materialize(candidate_texts.distinct())
    ).components(members, exact_edges)

    labelled = _with_components(sketches.select("doc_id", "n_shingles"), components)
    return labelled.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep each cluster's lowest-id document, with all columns; see :func:`find_near_duplicates`.

    Duplicate ids are resolved by keeping the longest text, with ties broken by a hash of all
    columns. All rows with a null id are kept.
    """
    kept_ids = find_near_duplicates(docs, config).filter("kept").select("doc_id")
    kept_docs = docs.select("doc_id", struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    row_hash = xxhash64("row.text", to_json(col("row").dropFields("text")))
    window = Window.partitionBy("doc_id").orderBy(
        octet_length("row.text").desc(), row_hash
    )
    row_number = F.row_number().over(window)
    deduplicated = (
        kept_docs.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
    return docs.filter(isnull("doc_id")).union(deduplicated)


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with the bucket's smallest id as ``first``."""
    members = sketches.select(explode("buckets").alias("bucket"), "doc_id")
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
        .drop("last")
    )
    return materialize(salted_join(members, materialize(candidate_buckets), "bucket"))


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the current ``component`` of each row's ``doc_id``."""
    labelled = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, with their ``n_members``."""
    is_spanning = (F.min("component") < F.max("component")).alias("is_spanning")
    buckets = members.groupBy("bucket").agg(count("*").alias("n_members"), is_spanning)
    return buckets.filter("is_spanning").drop("is_spanning")


@dataclass(frozen=True)
class _EdgeSearch:
    """Finds near-duplicate edges among ``texts``, the documents that share at least one bucket."""

    similarity: MinHashConfig
    texts: DataFrame

    def components(self, members: DataFrame, exact_edges: DataFrame) -> DataFrame:
        """Compute connected components over ``exact_edges`` and the edges found within buckets."""
        other_members = members.filter("doc_id != first")
        initial_pairs = other_members.selectExpr("doc_id AS source", "first AS target")
        components = connected_components(
            self._links_among(initial_pairs).union(exact_edges)
        )

        labelled = materialize(
            _with_components(other_members.drop("first"), components)
        )
        unresolved, n_unresolved = materialize_and_count(
            _filter_multi_component_buckets(labelled)
        )
        if not n_unresolved:
            return components
        docs = salted_join(labelled, unresolved, "bucket", "left_semi").drop("bucket")
        remaining = self._by_rarest_shingles(docs.distinct())
        n_pivots = FIRST_PIVOTS
        while (pending := self._in_open_buckets(materialize(remaining))) is not None:
            log.info("Comparing about %d pivots in each open bucket", n_pivots)
            is_pivot = _is_pivot(n_pivots)
            pairs = self._pairs_across_components(pending, pending.filter(is_pivot))
            edges, n_edges = materialize_and_count(self._links_among(pairs))
            if n_edges:
                components = connected_components(edges.union(components))
            remaining = pending.filter(~is_pivot).drop("component", "main", "outsiders")
            remaining = _with_components(remaining, components)
            n_pivots = n_pivots * PIVOT_GROWTH
        return components

    def _links_among(self, pairs: DataFrame) -> DataFrame:
        """Return the ``source``/``target`` pairs that meet the exact Jaccard threshold."""
        targets = self.texts.toDF("target", "target_text")
        text_pairs = salted_join(materialize(pairs.distinct()), targets, "target").join(
            self.texts.toDF("source", "source_text"), "source"
        )
        is_match = apply_row_udf(
            self.similarity.are_linked, "boolean", "source_text", "target_text"
        )
        compared = with_struct_fields(text_pairs, struct(is_match.alias("are_linked")))
        return compared.filter("are_linked").select("source", "target")

    def _by_rarest_shingles(self, docs: DataFrame) -> DataFrame:
        """Prefix filter: emit a row per document and shingle that could be a match's rarest.

        Only shingles that also occur in another component are considered. ``n_shared`` counts a
        document's shingles from this one to its most frequent, an upper bound on its overlap with
        any document that shares no rarer shingle. Components only grow, so the bound stays valid.
        """
        hashes = apply_row_udf(
            self.similarity.shingle_hashes, "array<long>", "text"
        ).alias("hashes")
        hashed = with_struct_fields(docs.join(self.texts, "doc_id"), struct(hashes))
        doc_columns = (
            "doc_id",
            "component",
            size("hashes").cast("long").alias("n_shingles"),
        )
        shingles = materialize(
            hashed.select(*doc_columns, explode("hashes").alias("bucket"))
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("n_members"), "bucket"
        )
        return (
            salted_join(
                shingles,
                materialize(_filter_multi_component_buckets(shingles)),
                "bucket",
            )
            .withColumn("n_shared", F.row_number().over(frequency_window).cast("long"))
            .filter(self._suffices(col("n_shared"), other_size=col("n_shared")))
            .drop("n_members")
        )

    def _suffices(self, overlap: Column, other_size: Column) -> Column:
        """Check whether ``overlap`` with a set of ``other_size`` meets the Jaccard threshold."""
        union_size = col("n_shingles") + other_size - overlap
        return 100 * overlap >= self.similarity.min_percent * union_size

    def _in_open_buckets(self, members: DataFrame) -> DataFrame | None:
        """Return members that can still match within a bucket, or None if all buckets are resolved.

        Adds the bucket's largest component (``main``) and member count outside it (``outsiders``).
        """
        component_sizes = members.groupBy("bucket", "component").agg(
            count("*").alias("n"), F.min("n_shingles").alias("smallest")
        )
        bucket_stats = component_sizes.groupBy("bucket").agg(
            F.max(struct("n", "component"))["component"].alias("main"),
            (F.sum("n") - F.max("n")).alias("outsiders"),
            F.min("smallest").alias("smallest"),
        )
        unresolved, n_unresolved = materialize_and_count(
            bucket_stats.filter("outsiders > 0")
        )
        if not n_unresolved:
            return None
        can_match = self._suffices(col("n_shared"), col("smallest"))
        return (
            salted_join(members, unresolved, "bucket")
            .filter(can_match)
            .drop("smallest")
        )

    def _pairs_across_components(
        self, members: DataFrame, pivots: DataFrame
    ) -> DataFrame:
        """Pair pivots with members of other components, pruning by the upper bound on overlap."""
        pivot_struct = struct("doc_id", "component", "n_shingles", "n_shared").alias(
            "pivot"
        )
        can_match = self._suffices(
            least("n_shared", "pivot.n_shared"), col("pivot.n_shingles")
        )
        can_match &= col("component") != col("pivot.component")
        pivots = materialize(pivots.select("bucket", pivot_struct))
        pairs = salted_join(members, pivots, "bucket", condition=can_match)
        return pairs.select(
            col("doc_id").alias("source"), col("pivot.doc_id").alias("target")
        )


def _is_pivot(n_pivots: int) -> Column:
    """Sample about ``n_pivots`` non-``main`` members per bucket, consistently across buckets."""
    hash_fraction = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    return (col("component") != col("main")) & (
        hash_fraction * col("outsiders") < n_pivots
    )
