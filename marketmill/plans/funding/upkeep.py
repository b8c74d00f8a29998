"""Full loads and incremental refreshes of the typed funding rounds table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from marketmill.plans.funding import documents
from marketmill.plans.funding.crawl import is_document, filter_successful_fetches
from marketmill.runtime import materialize
from marketmill.sources.merged import MergedTable, hash_bucket
from marketmill.sources.output import OutputFolder

ROUND_KEY = ["json_url", "round_no"]
ROUND_SCHEMA = (
    "json_url string, round_no int, company_name string, country_code string, state_code string,"
    " amount decimal(18,2), currency_code string, funded_year int, funded_on date"
)


def get_funding_table(output: OutputFolder) -> MergedTable:
    """Return the ``funding_rounds`` table. A document's rounds are always replaced together."""
    bucket = hash_bucket(output, "json_url")
    return MergedTable(output, "funding_rounds", ROUND_SCHEMA, ["json_url"], bucket)


def write_funding_table(fetches: DataFrame, output: OutputFolder) -> DataFrame:
    """Overwrite the funding table with the rounds from the latest documents and return it."""
    table = get_funding_table(output)
    table.replace(documents.get_current_rounds(fetches))
    return table.read()


def refresh_funding_table(
    fetches: DataFrame, new_fetches: DataFrame, output: OutputFolder
) -> DataFrame:
    """Upsert the rounds from a batch of fetches into the funding table and return the changes.

    ``fetches`` is the full crawl, including ``new_fetches``. Only documents fetched in the batch
    are parsed, and only those whose rounds changed are rewritten.
    """
    table = get_funding_table(output)
    document_fetches = filter_successful_fetches(
        new_fetches.filter(is_document(col("url")))
    )
    urls = materialize(document_fetches.select(col("url").alias("json_url")).distinct())
    new_rounds = materialize(
        documents.extract_typed_rounds(documents.parse_latest_documents(fetches, urls))
    )
    old_rounds = table.read_partitions_of(urls).join(urls, "json_url", "left_semi")

    changes = output.replace_table(
        "funding_changes", diff_rounds(old_rounds, new_rounds)
    )
    changed_urls = changes.select("json_url")
    table.upsert(
        new_rounds.join(changed_urls, "json_url", "left_semi"), keys=changed_urls
    )
    return changes


def diff_rounds(old_rounds: DataFrame, new_rounds: DataFrame) -> DataFrame:
    """Return rounds inserted, deleted or updated between two snapshots, with old and new amounts."""
    before, after = (
        snapshot.select(*ROUND_KEY, struct(*new_rounds.columns).alias(name))
        for name, snapshot in (("old", old_rounds), ("new", new_rounds))
    )
    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        before.join(after, ROUND_KEY, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            *ROUND_KEY,
            change_kind.alias("change_kind"),
            col("old.amount").alias("old_amount"),
            col("new.amount").alias("new_amount"),
        )
    )
