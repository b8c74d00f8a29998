"""Run small queries concurrently to speed up the tests."""

from concurrent.futures import ThreadPoolExecutor

MAX_CONCURRENT_QUERIES = 4


def run_queries_concurrently(spark, queries, data_dir):
    """Run the queries and map each one to a completed future holding its Arrow table.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run(query):
        return query(spark, data_dir).toArrow()

    # PySpark initializes streaming lazily and without a lock, so run streaming queries serially.
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as batch_pool, ThreadPoolExecutor(
        1
    ) as stream_pool:
        return {
            query: (
                stream_pool if ".streaming." in query.__module__ else batch_pool
            ).submit(run, query)
            for query in queries
        }
