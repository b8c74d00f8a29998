"""Extract one row per funding round from index pages, company pages and JSON documents.

Each stage overwrites its results in the output folder and can be run independently:

=============  =================  ===================  ======================
Stage          Table              Delimited files      Rejects
=============  =================  ===================  ======================
``companies``  ``companies``      ``company_list``     ``rejects/companies``
``links``      ``links``          ``link_list``        ``rejects/links``
``rounds``     ``rounds``         ``funding_export``   ``rejects/rounds``
=============  =================  ===================  ======================

Stages pass data through the tables rather than the delimited files, so a comma or quote in a name
cannot cause a company to be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, isnotnull, isnull, lit, size, when

from marketmill.functions.delimited import OutputDialect, split_fields
from marketmill.operators.joins import salted_join
from marketmill.plans.funding import documents, listings
from marketmill.plans.funding.crawl import DirectoryConfig
from marketmill.plans.funding.documents import EXPORTED_COMPANY_COLUMNS, ROUND_KEYS
from marketmill.runtime import materialize, side_jobs, with_columns_once
from marketmill.sources.export import write_records
from marketmill.sources.output import OutputFolder

STAGES = ("companies", "links", "rounds")
EXPORT_COLUMNS = (*EXPORTED_COMPANY_COLUMNS, *ROUND_KEYS)

# Name, columns and dialect of each stage's delimited export.
_STAGE_FILES = {
    "companies": (
        "company_list",
        ("company_name", "company_url"),
        OutputDialect(escape=None),
    ),
    "links": (
        "link_list",
        ("company_name", "company_url", "json_url"),
        OutputDialect(escape=None),
    ),
    "rounds": ("funding_export", EXPORT_COLUMNS, OutputDialect()),
}


def extract_funding(
    fetches: DataFrame,
    directory: DirectoryConfig,
    output: OutputFolder,
    start_at: str = STAGES[0],
    stop_after: str = STAGES[-1],
) -> DataFrame:
    """Run the stages from ``start_at`` through ``stop_after`` and return the last stage's table.

    A run that starts at a later stage reads the previous stage's table from ``output``.
    """
    if start_at not in STAGES or stop_after not in STAGES[STAGES.index(start_at) :]:
        raise ValueError(f"the stages are {', '.join(STAGES)}, in this order")
    start_index = STAGES.index(start_at)
    stop_index = STAGES.index(stop_after)

    def extract_rounds(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        rounds, rejects = extract_linked_rounds(
            links.select("json_url", "company_url"), fetches
        )
        return rounds.select(*EXPORT_COLUMNS), rejects

    transforms = {
        "companies": lambda _: listings.list_companies(fetches, directory),
        "links": lambda companies: listings.find_document_links(
            companies, fetches, directory
        ),
        "rounds": extract_rounds,
    }
    table = output.read_table(STAGES[start_index - 1]) if start_index else None
    with _open_stage_writer(output) as write_stage:
        for stage in STAGES[start_index : stop_index + 1]:
            table = write_stage(stage, *transforms[stage](table))
    return table


def funnel(output: OutputFolder, stages: Sequence[str] = STAGES) -> DataFrame:
    """Return control totals for each stored stage: ``kept`` rows and rejects by reason.

    A site layout change raises no error, but shows up here as a spike in one rejection reason.
    """
    outcomes = []
    for stage in stages:
        outcomes.append(output.read_table(stage).select(lit(stage), lit("kept")))
        outcomes.append(
            output.read_table(f"rejects/{stage}").select(lit(stage), "reason")
        )
    all_outcomes = reduce(DataFrame.union, outcomes).toDF("stage", "outcome")
    return all_outcomes.groupBy("stage", "outcome").agg(count("*").alias("n_rows"))


def extract_from_link_lines(
    lines: DataFrame, fetches: DataFrame, output: OutputFolder
) -> DataFrame:
    """Run the ``rounds`` stage on an external link file with the URL in each line's third field."""
    links = materialize(parse_document_links(lines))
    valid_links = links.filter(isnull("reason")).select("line_id", "json_url")
    rounds, rejects = extract_linked_rounds(valid_links, fetches)
    rejected_lines = links.filter(isnotnull("reason"))
    rejected_lines = rejected_lines.select(
        "line_id", "reason", col("line_text").alias("raw_text")
    )
    rejects = rejects.unionByName(rejected_lines, allowMissingColumns=True)
    with _open_stage_writer(output) as write_stage:
        return write_stage(
            "rounds", rounds.select("line_id", "round_no", *EXPORT_COLUMNS), rejects
        )


def parse_document_links(lines: DataFrame) -> DataFrame:
    """Add each link line's ``json_url``, or a rejection ``reason`` if it has none."""
    split_lines = with_columns_once(lines, fields=split_fields(col("line_text")))
    reason = (
        when(isnull("line_text"), "no_text")
        .when(isnull("fields"), "open_quote")
        .when(size("fields") < 3, "too_few_fields")
    )
    return split_lines.withColumns(
        {"json_url": get("fields", 2), "reason": reason}
    ).drop("fields")


def extract_linked_rounds(
    links: DataFrame, fetches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the funding rounds and rejects for each link's ``json_url``.

    Each fetch is parsed once, regardless of how many links reference it.
    """
    parsed = documents.parse_latest_documents(fetches, links.select("json_url"))
    parsed = parsed.withColumn("is_stored", lit(True))
    joined = salted_join(links, materialize(parsed), "json_url", "left").withColumn(
        "fault", when(col("is_stored"), col("fault")).otherwise("missing_document")
    )
    rounds = documents.explode_rounds(joined, *links.columns, *EXPORTED_COMPANY_COLUMNS)
    rejects = documents.extract_rejects(joined, *links.columns).withColumnRenamed(
        "json_url", "url"
    )
    return rounds, rejects


def export_round_amounts(fetches: DataFrame, output: OutputFolder) -> DataFrame:
    """Export only the amount, currency, month and day of the rounds in all stored documents."""
    amounts = materialize(
        documents.round_amounts(documents.get_latest_documents(fetches))
    )
    write_records(amounts.drop("json_url", "round_no"), output, "round_amounts")
    return amounts


def quarantine_documents(fetches: DataFrame, output: OutputFolder) -> DataFrame:
    """Overwrite ``rejects/documents`` with every document and round that cannot be exported."""
    parsed = documents.parse_documents(documents.get_latest_documents(fetches))
    return output.replace_table(
        "rejects/documents", documents.extract_rejects(parsed, "json_url")
    )


@contextmanager
def _open_stage_writer(output: OutputFolder) -> Iterator[Callable[..., DataFrame]]:
    """Yield ``write_stage(stage, df, rejects)``, which returns as soon as the table is written.

    Rejects and delimited files are written in the background.
    """
    with side_jobs(output.spark) as submit:

        def write_stage(stage: str, df: DataFrame, rejects: DataFrame) -> DataFrame:
            submit(output.replace_table, f"rejects/{stage}", rejects)
            table = output.replace_table(stage, df)
            name, columns, dialect = _STAGE_FILES[stage]
            submit(write_records, table.select(*columns), output, name, dialect)
            return table

        yield write_stage
