"""Exact Jaccard self-join on word shingles, and near-duplicate clustering of the matching pairs."""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.arrays import lengths_to_offsets, run_starts
from hazeline.llm.count_min import BucketedCorpus, read_estimates
from hazeline.llm.frames import arrow_schema, columns_except, materialize_table
from hazeline.llm.signatures import prefix_signatures
from hazeline.llm.words import WordBatch, window_hashes
from hazeline.operators.graphs import CHUNK_EDGES, connected_components
from hazeline.operators.joins import KeyFilter, salted_join

# Per-pass growth factor for the number of probes, the documents compared with the rest of their signature.
PROBE_GROWTH = 256

# A posting's shape is its set size and reach (overlap upper bound), quantized to this many bits.
# Quantizing limits the number of distinct shapes per signature.
SHAPE_BITS = 8

# A large group's id is replicated once per this many members, which adds less than 0.5% more rows.
# Spark's skew handling is based on bytes and misses these groups because they compress to almost nothing.
MEMBERS_PER_SALT = 256

_PROFILE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_digest binary, rarity double, shared array<bigint>, "
    "signatures array<bigint>, reaches array<bigint>"
)
_CANDIDATE_FILTER = "set_digest IS NOT NULL AND doc_id IS NOT NULL"


class JaccardJoin:
    """Self-join matching documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A document's set holds its distinct sequences of `shingle_words` words after ASCII lowercasing; a
    shorter text is a single shingle. The threshold check uses exact arithmetic on 64-bit shingle hashes.

    The constructor counts all shingles, computes each set's prefix signatures (see `signatures`) and
    deduplicates identical sets. A posting pairs a set with one of its signatures. Postings that share
    a signature form candidate pairs, which are verified against their full sets.

    Null or blank texts have no shingles and never match, and neither do rows with a null `doc_id`.
    Rows with a duplicate `doc_id` are each compared using their own text. Other columns are
    ignored, and empty input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        bucket_bytes: int | None = None,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles have at least one word, and the threshold lies above 0 and at most at 1"
            )
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        schema = arrow_schema(_PROFILE_SCHEMA)
        corpus = BucketedCorpus(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text AS text"), bucket_bytes
        )
        estimates = corpus.estimates(
            lambda bucket: np.concatenate(_shingle_sets(bucket["text"], shingle_words))
        )
        profile_fn = partial(
            _build_profiles,
            shingle_words=shingle_words,
            threshold=ratio,
            n_shards=corpus.n_shards,
            schema=schema,
        )
        self._threshold = ratio
        self._n_files = corpus.n_shards
        self._profiles = materialize_table(
            corpus.with_answers(estimates, profile_fn, _PROFILE_SCHEMA)
        )
        aggs = (
            F.first(name).alias(name)
            for name in self._profiles.drop("doc_id", "set_digest").columns
        )
        unique_sets = (
            self._profiles.where(_CANDIDATE_FILTER)
            .groupBy("set_digest")
            .agg(F.min("doc_id").alias("doc_id"), *aggs)
        )
        self._sets = self._store(
            unique_sets.withColumn("node", F.monotonically_increasing_id())
        )

    def representatives(self) -> DataFrame:
        """Return (doc_id, n_shingles, representative), mapping each document to the minimum `doc_id` with its set."""
        return self._per_document(
            self._sets.selectExpr("set_digest", "doc_id AS representative")
        )

    def pairs(self) -> DataFrame:
        """Return (doc_a, doc_b, similarity) for each matching pair of `representatives`, smaller id first."""
        postings = self._postings().withColumn("component", F.col("node"))
        edges = self._verified(
            self._pairs_with_probes(self._with_probes(postings, quota=1 << 62))
        )
        for side in ("src", "dst"):
            edges = edges.join(
                self._sets.selectExpr(f"node AS {side}", f"doc_id AS {side}_id"), side
            )
        return edges.selectExpr(
            "least(src_id, dst_id) AS doc_a",
            "greatest(src_id, dst_id) AS doc_b",
            "similarity",
        )

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id), labelling each document with its component's minimum `doc_id`.

        A pair is skipped only if other edges already connect it, so the result equals the connected
        components of all `pairs`, while a large near-duplicate cluster costs about one comparison per member.

        Each posting is first compared with the lowest-rarity set of its signature. After that, only
        signatures that span multiple components are processed, and only postings outside the largest
        of those components are used as probes. Each pass limits the number of probes, since the edges
        it finds often make the rest unnecessary. Passes repeat until no probes remain.
        """
        postings = self._postings()
        edges = self._verified(self._pairs_with_typical(postings))
        labels = self._labels(edges)
        for iteration in count(1):
            quota = PROBE_GROWTH**iteration
            postings = self._with_probes(_with_component(postings, labels), quota)
            if postings.isEmpty():
                break
            edges = edges.union(self._verified(self._pairs_with_probes(postings)))
            labels = self._labels(edges)
            postings = postings.where(F.col("n_outside") > quota).select(
                "node", "n_shingles", "signature", "reach"
            )
            if postings.isEmpty():
                break
        members = self._store(
            _with_component(self._sets.select("node", "set_digest", "doc_id"), labels)
        )
        component_ids = self._store(
            members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        labelled_members = salted_join(
            members, component_ids, "component", MEMBERS_PER_SALT
        )
        return self._per_document(labelled_members.select("set_digest", "component_id"))

    def _per_document(self, set_ids: DataFrame) -> DataFrame:
        """Join (set_digest, id) rows back to documents. Non-candidates fall back to their own `doc_id`."""
        docs = self._profiles.select("set_digest", "doc_id", "n_shingles")
        joined = salted_join(
            docs.where(_CANDIDATE_FILTER), set_ids, "set_digest", MEMBERS_PER_SALT
        ).drop("set_digest")
        return joined.union(
            docs.where(f"NOT ({_CANDIDATE_FILTER})").select(
                "doc_id", "n_shingles", "doc_id"
            )
        )

    def _postings(self) -> DataFrame:
        explode_expr = "inline(arrays_zip(signatures, reaches)) AS (signature, reach)"
        return self._sets.selectExpr("node", "n_shingles", "rarity", explode_expr)

    def _pairs_with_typical(self, postings: DataFrame) -> DataFrame:
        least_rare = F.min(F.struct("rarity", "node", "n_shingles", "reach")).alias(
            "probe"
        )
        probes = self._store(
            postings.groupBy("signature")
            .agg(least_rare, F.count("*").alias("n"))
            .where("n > 1")
        )
        return self._within_reach(
            postings.join(probes, "signature").where("node <> probe.node")
        )

    def _with_probes(self, postings: DataFrame, quota: int) -> DataFrame:
        """Keep postings whose signature spans components, sampling up to about `quota` probes per signature.

        A probe's `partners` lists the shapes in its signature that it could match. It is never joined to the others.
        """
        bin_width = (
            f"shiftleft(1L, greatest(length(bin(n_shingles)) - {SHAPE_BITS}, 0))"
        )
        shape = F.expr(
            f"struct(n_shingles - n_shingles % {bin_width} AS n_shingles, reach | {bin_width} - 1 AS reach)"
        )
        postings = postings.withColumn("shape", shape)
        component_shapes = (
            postings.groupBy("signature", "component")
            .agg(F.count("*").alias("n"), F.collect_set("shape").alias("shapes"))
            .selectExpr(
                "signature", "component", "n", "posexplode(shapes) AS (place, shape)"
            )
        )
        signature_stats = component_shapes.groupBy("signature").agg(
            F.expr("max(struct(n, component)).component AS largest"),
            F.expr("sum(if(place = 0, n, 0)) - max(n) AS n_outside"),
            F.collect_set("shape").alias("shapes"),
        )
        sample_bucket = F.pmod(F.xxhash64("node", F.lit(quota)), F.col("n_outside"))
        partner_shapes = F.filter(
            "shapes", lambda other: self._could_link(F.col("shape"), other)
        )
        pending = postings.join(
            self._store(signature_stats.where("n_outside > 0")), "signature"
        )
        is_probe = F.expr("component <> largest") & (sample_bucket < quota)
        return self._store(
            pending.withColumn("partners", F.when(is_probe, partner_shapes)).drop(
                "largest", "shapes"
            )
        )

    def _pairs_with_probes(self, postings: DataFrame) -> DataFrame:
        probe = F.struct("node", "component", "n_shingles", "reach").alias("probe")
        probes = postings.select(
            "signature", F.explode("partners").alias("shape"), probe
        )
        pairs = probes.join(
            postings.withColumn("probes_too", F.isnotnull("partners")),
            ["signature", "shape"],
        )
        return self._within_reach(
            pairs.where(
                "component <> probe.component AND (NOT probes_too OR probe.node < node)"
            )
        )

    def _within_reach(self, pairs: DataFrame) -> DataFrame:
        candidates = pairs.where(
            self._could_link(F.col("probe"), F.struct("n_shingles", "reach"))
        )
        return candidates.selectExpr("probe.node AS src", "node AS dst").distinct()

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return matching (src, dst) candidates with their `similarity`. Few non-candidate sets are shuffled."""
        pairs = self._store(candidates)
        node_filter = KeyFilter(
            pairs.select(F.explode(F.array("src", "dst")).alias("node")), ["node"]
        )
        sets = node_filter.candidates(self._sets).select("node", "n_shingles", "shared")
        for side in ("dst", "src"):
            pairs = pairs.join(sets.toDF(side, f"{side}_size", f"{side}_shared"), side)
        overlap_expr = "bigint(size(array_intersect(src_shared, dst_shared))) AS common"
        overlaps = pairs.selectExpr(
            "src", "dst", overlap_expr, "src_size + dst_size AS sizes"
        )
        edges = overlaps.where(self._suffices(F.col("common"), F.col("sizes")))
        return self._store(
            edges.selectExpr("src", "dst", "common / (sizes - common) AS similarity")
        )

    def _labels(self, edges: DataFrame) -> DataFrame:
        return self._store(
            connected_components(edges.coalesce(edges.count() // CHUNK_EDGES + 1))
        )

    def _could_link(self, a: Column, b: Column) -> Column:
        return self._suffices(
            F.least(a["reach"], b["reach"]), a["n_shingles"] + b["n_shingles"]
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * self._threshold.denominator
            >= (size_sum - overlap) * self._threshold.numerator
        )

    def _store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. One file per sketch shard is enough, as these tables are far smaller than the texts."""
        return materialize_table(df.coalesce(self._n_files))


def deduplicate_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bucket_bytes: int | None = None,
) -> DataFrame:
    """Keep the document with the minimum `doc_id` in each `JaccardJoin` component, preserving all columns.

    For a duplicate `doc_id`, the row whose text sorts first is kept. All rows with a null `doc_id` are kept.
    """
    components = JaccardJoin(docs, shingle_words, threshold, bucket_bytes).components()
    # Materialize for accurate size statistics, so Spark can drop a small set of duplicates before shuffling any text.
    duplicate_ids = materialize_table(
        components.where("doc_id <> component_id").select("doc_id")
    )
    packed = docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, "text")).alias("carried")
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    ranked = (
        packed.where("doc_id IS NOT NULL")
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_num)
    )
    return docs.where("doc_id IS NULL").unionByName(
        ranked.where("place = 1").select("carried.*", "text")
    )


def _shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = WordBatch(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_words)
    sets = []
    for start, n_words in zip(
        words.offsets[:-1].tolist(), words.counts.tolist(), strict=True
    ):
        if n_words < shingle_words:
            sets.append(window_hashes(word_hashes[start : start + n_words], n_words))
        else:
            sorted_shingles = np.sort(
                shingles[start : start + n_words - shingle_words + 1]
            )
            sets.append(sorted_shingles[run_starts(sorted_shingles)])
    return sets


def _build_profiles(
    docs: pa.Table,
    estimates: pa.Table,
    shingle_words: int,
    threshold: Fraction,
    n_shards: int,
    schema: pa.Schema,
) -> pa.Table:
    """Build each document's join profile. Documents without signatures cannot match and get only an id and size."""
    sets = _shingle_sets(docs["text"], shingle_words)
    split_points = lengths_to_offsets([len(tokens) for tokens in sets])[1:-1]
    frequencies = np.split(
        read_estimates(np.concatenate(sets), estimates, n_shards), split_points
    )
    profiles = []
    for doc_id, tokens, frequency in zip(
        docs["doc_id"].to_pylist(), sets, frequencies, strict=True
    ):
        profiles.append({"doc_id": doc_id, "n_shingles": len(tokens)})
        signatures, overlap_bounds = prefix_signatures(tokens, frequency, threshold)
        if len(signatures):
            profiles[-1] |= {
                "set_digest": blake2b(tokens.tobytes(), digest_size=16).digest(),
                "rarity": np.mean(1 / frequency),
                # Shingles unique to one document cannot appear in an intersection.
                "shared": tokens[frequency > 1].view(np.int64),
                "signatures": signatures.view(np.int64),
                "reaches": overlap_bounds,
            }
    return pa.Table.from_pylist(profiles, schema)


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
