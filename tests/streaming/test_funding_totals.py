import datetime
import json

from marketmill.plans.funding.documents import COMPANY_KEYS, ROUND_KEYS
from marketmill.plans.funding.upkeep import write_funding_table
from marketmill.sources.catalog import read_table
from marketmill.sources.merged import MergedTable
from marketmill.streaming.funding import FundingTotals
from tests.support import funding_model
from tests.support.frames import assert_same_rows, read_input_rows, write_table

FETCHED_AT = datetime.datetime(2012, 2, 1)


def test_stream_updates_table_written_by_batch_job(spark, odd_dir, output, tmp_path):
    fetches = read_table(spark, odd_dir, "crawl_pages")
    is_new = "url LIKE '%/c0.js'"
    write_funding_table(fetches.filter(f"NOT {is_new}"), output)
    fetches.filter(is_new).write.parquet(f"{tmp_path}/inbox/crawl_pages.parquet")

    totals = FundingTotals(output).catch_up(f"{tmp_path}/inbox").totals()
    assert_same_rows(
        totals, funding_model.yearly_totals(read_input_rows(odd_dir, "crawl_pages"))
    )


def test_scans_full_table_only_when_max_amount_is_removed(
    output, tmp_path, monkeypatch
):
    fetches = []
    full_scans = []
    original_read = MergedTable.read
    monkeypatch.setattr(
        MergedTable,
        "read",
        lambda table: full_scans.append(table) or original_read(table),
    )

    def ingest_and_verify(**rounds_by_company):
        new_fetches = []
        for company, amounts in rounds_by_company.items():
            overrides = (
                {"raised_amount": amount, "funded_year": year}
                for year, amount in amounts
            )
            defaults = dict.fromkeys(ROUND_KEYS) | {"raised_currency_code": "USD"}
            array_fields = {
                "offices": [],
                "funding_rounds": [defaults | values for values in overrides],
            }
            text = json.dumps(dict.fromkeys(COMPANY_KEYS, company) | array_fields)
            new_fetches.append(
                (len(fetches + new_fetches), f"{company}.js", text, None, FETCHED_AT)
            )
        write_table(
            tmp_path / "inbox", "crawl_pages", new_fetches, f"part-{len(fetches)}"
        )
        fetches.extend(new_fetches)
        full_scans.clear()
        totals = FundingTotals(output).catch_up(f"{tmp_path}/inbox").totals()
        expected = list(
            funding_model.yearly_totals(
                read_input_rows(tmp_path / "inbox", "crawl_pages")
            )
        )
        assert_same_rows(totals, expected)
        return len(expected), len(full_scans)

    ingest_and_verify(
        a=[(2010, 9), (2011, 5)], b=[(2010, 3), (2011, None)], c=[(2009, 1)]
    )
    assert ingest_and_verify(a=[(2010, 9), (2010, 2)], c=[]) == (2, 0)
    assert ingest_and_verify(a=[(2010, 1)]) == (2, 1)
