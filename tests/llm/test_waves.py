from pyspark.sql.functions import col

from marketmill.llm.waves import search_top_k_in_waves
from tests.support.frames import assert_same_rows, to_tuples


def test_score_thresholds_prune_most_candidates_without_changing_top_k(spark):
    scored_df = spark.range(20_000).selectExpr(
        "id % 4 AS request",
        "id AS vec_id",
        "pmod(hash(id), 2000) AS score",
        "id div 200 AS part",
    )
    # The last request has too few results to establish a score threshold.
    scored_df, counts_by_wave = (
        scored_df.filter("request < 3 OR vec_id % 10000 = 3"),
        {},
    )

    def search(partitions, thresholds_df):
        candidates_df = scored_df.filter(
            col("part").between(partitions[0], partitions[-1])
        )
        if thresholds_df is not None:
            candidates_df = candidates_df.join(thresholds_df, "request", "left").filter(
                "floor IS NULL OR score >= floor"
            )
        counts_by_wave[partitions] = candidates_df.count()
        return candidates_df.select("request", "vec_id", "score")

    top_k_df = search_top_k_in_waves(search, ["request"], 5, n_parts=100, n_first=2)
    sorted_rows = sorted(
        to_tuples(scored_df.drop("part")), key=lambda row: (-row[2], row[1])
    )
    top_k_per_request = (
        [row for row in sorted_rows if row[0] == request][:5] for request in range(4)
    )
    assert_same_rows(
        top_k_df,
        [
            (*row, rank)
            for rows in top_k_per_request
            for rank, row in enumerate(rows, 1)
        ],
    )
    assert list(counts_by_wave) == [range(2), range(2, 16), range(16, 100)]
    assert counts_by_wave[range(16, 100)] < 200
