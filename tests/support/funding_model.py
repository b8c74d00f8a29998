"""Row-by-row reference model of the funding jobs, using the standard library JSON parser."""

import datetime
import itertools
import json
import re
import statistics
from collections import Counter, defaultdict, namedtuple
from decimal import Decimal

from tests.support import page_model
from tests.support.delimited_model import split_fields
from tests.support.page_model import (
    sort_fetches,
    json_links,
    get_latest_pages,
    get_page_outcomes,
)

COMPANY_FIELDS = [
    "name",
    "profile_url",
    "homepage_url",
    "total_money_raised",
    "number_of_employees",
]
OFFICE_FIELDS = ["city", "state_code", "country_code"]
ROUND_FIELDS = [
    "raised_amount",
    "raised_currency_code",
    "funded_year",
    "funded_month",
    "funded_day",
]
CENT = Decimal("0.01")

Round = namedtuple("Round", "url number name country state amount currency year day")


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def load(text):
    """Parse JSON, keeping numbers as strings. Return None for invalid JSON."""
    try:
        return json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except (TypeError, ValueError):
        return None


def has(value, keys):
    return isinstance(value, dict) and all(key in value for key in keys)


def fault(document):
    if not isinstance(document, dict):
        return "not_object"
    if not has(document, [*COMPANY_FIELDS, "offices", "funding_rounds"]):
        return "missing_key"
    if not all(
        isinstance(document[key], list) for key in ("offices", "funding_rounds")
    ):
        return "not_array"
    if document["offices"] and not has(document["offices"][0], OFFICE_FIELDS):
        return "bad_office"
    return None


def get_first_office_values(document):
    return [
        document["offices"][0][key] if document["offices"] else ""
        for key in OFFICE_FIELDS
    ]


def rounds(document, keys=ROUND_FIELDS):
    valid_rounds = itertools.takewhile(
        lambda element: has(element, keys), document["funding_rounds"]
    )
    return [
        (n, *(element[key] for key in keys))
        for n, element in enumerate(valid_rounds, 1)
    ]


def documents(fetches):
    return {
        url: load(text)
        for url, text in get_latest_pages(fetches).items()
        if url.endswith(".js")
    }


def get_valid_documents(fetches):
    return {
        url: document
        for url, document in documents(fetches).items()
        if not fault(document)
    }


def profiles(fetches):
    for url, doc in get_valid_documents(fetches).items():
        counts = len(doc["offices"]), len(doc["funding_rounds"])
        yield url, *(doc[key] for key in COMPANY_FIELDS), *get_first_office_values(
            doc
        ), *counts


def rejects(fetches):
    for url, document in documents(fetches).items():
        if reason := fault(document):
            yield url, 0, reason
            continue
        first_invalid = len(rounds(document)) + 1
        for number in range(first_invalid, len(document["funding_rounds"]) + 1):
            yield url, number, (
                "bad_round" if number == first_invalid else "after_bad_round"
            )


def round_amounts(fetches):
    for url, document in documents(fetches).items():
        if isinstance(document, dict) and isinstance(
            document.get("funding_rounds"), list
        ):
            yield from (
                (url, *row)
                for row in rounds(document, ROUND_FIELDS[:2] + ROUND_FIELDS[3:])
            )


def build_export_rows(text):
    document = load(text)
    for number, *values in [] if fault(document) else rounds(document):
        yield number, document["name"], *get_first_office_values(document), *map(
            document.get, COMPANY_FIELDS[1:4]
        ), *values


def extraction(fetches):
    pages = get_latest_pages(fetches)
    return [
        row[1:]
        for *_, url in json_links(fetches)
        for row in build_export_rows(pages.get(url))
    ]


def moved_rounds(*crawls):
    fetches = [fetch for crawl in crawls for fetch in crawl]
    pages = get_latest_pages(fetches)
    final_urls = {row[0]: row[2] for row in page_model.redirects(fetches)}
    paths = set()
    for *_, company_url in page_model.listing(fetches):
        page_url = final_urls.get(company_url, company_url)
        for link in page_model.extract_json_links(pages.get(page_url, ""), page_url):
            if company_url in final_urls or link in final_urls:
                paths.add((company_url, page_url, final_urls.get(link, link)))
    return [
        (*path, *row[:2], *row[-5:])
        for path in paths
        for row in build_export_rows(pages.get(path[2]))
    ]


def extract_linked_urls(lines):
    parsed_lines = (
        (line["line_id"], split_fields(line["line_text"]) or []) for line in lines
    )
    return [(line_id, fields[2]) for line_id, fields in parsed_lines if len(fields) > 2]


def funnel(fetches):
    pages = get_latest_pages(fetches)
    outcomes = Counter(get_page_outcomes(fetches))
    for _, _, url in json_links(fetches):
        document = load(pages.get(url))
        if reason := fault(document) if url in pages else "missing_document":
            outcomes["rounds", reason] += 1
            continue
        n_rejected = len(document["funding_rounds"]) - len(rounds(document))
        outcomes["rounds", "kept"] += len(rounds(document))
        outcomes["rounds", "bad_round"] += min(n_rejected, 1)
        outcomes["rounds", "after_bad_round"] += max(n_rejected - 1, 0)
    return [(*outcome, n) for outcome, n in outcomes.items() if n]


def rounds_from_links(lines, fetches):
    pages = get_latest_pages(fetches)
    return [
        (n, *row)
        for n, url in extract_linked_urls(lines)
        for row in build_export_rows(pages.get(url))
    ]


def resolved_links(lines, fetches):
    fetches_with_html = (
        fetch for fetch in sort_fetches(fetches) if fetch["html"] is not None
    )
    by_url = group_rows(fetches_with_html, lambda fetch: fetch["url"])
    for line_id, url in extract_linked_urls(lines):
        latest = by_url[url][-1] if by_url[url] else {}
        yield line_id, url, len(by_url[url]), latest.get("fetch_id"), latest.get(
            "fetched_at"
        )


def _parse_date(year, month, day):
    try:
        is_valid_format = re.fullmatch(
            "[0-9]{4} [0-9]{1,2} [0-9]{1,2}", f"{year} {month} {day}"
        )
        return (
            datetime.date(int(year), int(month), int(day)) if is_valid_format else None
        )
    except ValueError:
        return None


def typed_rounds(fetches):
    for url, document in get_valid_documents(fetches).items():
        _, state, country = get_first_office_values(document)
        for number, *values in rounds(document):
            amount, currency, year, month, day = (
                (value or "").strip() for value in values
            )
            is_valid_amount = re.fullmatch(r"[0-9]{1,15}(\.[0-9]{1,2})?", amount)
            yield Round(
                *(url, number, document["name"], country or None, state or None),
                Decimal(amount).quantize(CENT) if is_valid_amount else None,
                currency.upper() or None,
                int(year) if re.fullmatch("[0-9]{4}", year) else None,
                _parse_date(year, month, day),
            )


def _summarize_rounds(rows):
    amounts = [r.amount for r in rows if r.amount is not None]
    return amounts, (
        len(rows),
        len({r.url for r in rows}),
        sum(amounts) if amounts else None,
    )


def _get_dated_rounds(fetches):
    return [r for r in typed_rounds(fetches) if r.currency and r.year is not None]


def by_location(fetches):
    rollup_keys = {
        "state": lambda r: (r.currency, r.year, r.country, r.state),
        "country": lambda r: (r.currency, r.year, r.country, None),
        "all": lambda r: (r.currency, r.year, None, None),
    }
    for level, key_func in rollup_keys.items():
        for key, rows in group_rows(_get_dated_rounds(fetches), key_func).items():
            amounts, summary = _summarize_rounds(rows)
            yield level, *key, *summary, (
                float(statistics.median(amounts)) if amounts else None
            )


def yearly_totals(fetches):
    for key, rows in group_rows(
        _get_dated_rounds(fetches), lambda r: (r.currency, r.year)
    ).items():
        amounts, summary = _summarize_rounds(rows)
        yield *key, *summary, max(amounts, default=None)


def top_funded(fetches):
    funded_rounds = (
        r
        for r in typed_rounds(fetches)
        if None not in (r.country, r.currency, r.amount)
    )
    by_company = group_rows(
        funded_rounds, lambda r: (r.country, r.currency, r.url, r.name)
    )
    totals = [
        (*key, len(rows), sum(r.amount for r in rows))
        for key, rows in by_company.items()
    ]
    for key, rows in group_rows(totals, lambda row: row[:2]).items():
        top_companies = sorted(rows, key=lambda row: (-row[5], row[2]))[:10]
        yield from ((*key, rank, *row[2:]) for rank, row in enumerate(top_companies, 1))


def growth_ranking(fetches):
    dated_rounds = (
        r for r in typed_rounds(fetches) if None not in (r.amount, r.currency, r.day)
    )
    scores = []
    for key, rows in group_rows(dated_rounds, lambda r: (r.url, r.currency)).items():
        amounts = [
            float(r.amount) for r in sorted(rows, key=lambda r: (r.day, r.number))
        ]
        growth_rates = [(b - a) / a for a, b in itertools.pairwise(amounts) if a > 0]
        if len(growth_rates) > 1:
            mean = statistics.mean(growth_rates)
            stddev = statistics.pstdev(growth_rates)
            score = round(mean / stddev, 9) if stddev >= 1e-12 else None
            scores.append((*key, len(growth_rates), round(mean, 9), score))
    scores.sort(key=lambda row: (row[4] is None, -(row[4] or 0), row[:2]))
    return [(rank, *row) for rank, row in enumerate(scores, 1)]


def total_check(fetches):
    grouped_rounds = group_rows(typed_rounds(fetches), lambda r: (r.url, r.currency))
    for url, document in get_valid_documents(fetches).items():
        pattern = r"([$€£¥])([0-9]{1,12}(?:\.[0-9]{1,2})?)([kMB]?)"
        if not (match := re.fullmatch(pattern, document["total_money_raised"] or "")):
            yield url, None, None, None, "unreadable"
            continue
        currency = ["USD", "EUR", "GBP", "JPY"]["$€£¥".index(match[1])]
        stated_total = Decimal(match[2]).quantize(CENT) * 1000 ** [
            "",
            "k",
            "M",
            "B",
        ].index(match[3])
        computed_total = sum(
            (r.amount or 0 for r in grouped_rounds[url, currency]), 0 * CENT
        )
        mismatch_status = (
            "stated_higher" if stated_total > computed_total else "stated_lower"
        )
        within_tolerance = abs(stated_total - computed_total) <= stated_total / 100
        yield url, currency, stated_total, computed_total, (
            "match" if within_tolerance else mismatch_status
        )


def profile_history(fetches):
    def get_tracked_values(fetch):
        doc = load(fetch["html"])
        metrics = (
            doc["number_of_employees"],
            doc["total_money_raised"],
            len(doc["funding_rounds"]),
        )
        return doc["name"], get_first_office_values(doc)[0], *metrics

    valid_fetches = (f for f in sort_fetches(fetches) if not fault(load(f["html"])))
    for url, rows in group_rows(valid_fetches, lambda fetch: fetch["url"]).items():
        versions = [
            (values, list(group))
            for values, group in itertools.groupby(rows, get_tracked_values)
        ]
        start_times = [group[0]["fetched_at"] for _, group in versions] + [None]
        for index, (values, group) in enumerate(
            versions if url.endswith(".js") else []
        ):
            yield url, index + 1, start_times[index], start_times[index + 1], len(
                group
            ), *values


def compute_table_changes(fetches, cutoff):
    earlier_fetches = [fetch for fetch in fetches if fetch["fetched_at"] < cutoff]
    old, new = (
        {r[:2]: r for r in typed_rounds(rows)} for rows in (earlier_fetches, fetches)
    )
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change_type = (
                "insert" if key not in old else "update" if key in new else "delete"
            )
            yield *key, change_type, *(
                snapshot[key].amount if key in snapshot else None
                for snapshot in (old, new)
            )


def duplicate_groups(fetches):
    def lowercase_ascii(text):
        return (text or "").encode().lower().decode()

    groups, first_url_by_key = {}, {}
    for url, document in get_valid_documents(fetches).items():
        site = re.sub(
            "^https?://", "", lowercase_ascii(document["homepage_url"])
        ).removeprefix("www.")
        groups[url] = {url}
        name_and_city = lowercase_ascii(document["name"]), lowercase_ascii(
            get_first_office_values(document)[0]
        )
        for match_key in filter(all, [(site.rstrip("/"),), name_and_city]):
            merged = groups[url] | groups[first_url_by_key.setdefault(match_key, url)]
            groups |= dict.fromkeys(merged, merged)
    return [(url, min(group), len(group)) for url, group in groups.items()]


def deduplicated_totals(fetches):
    group_by_url = {url: group for url, group, _ in duplicate_groups(fetches)}
    for key, rows in group_rows(
        _get_dated_rounds(fetches), lambda r: (r.currency, r.year)
    ).items():
        deduplicated, duplicates = [], []
        for matching_rounds in group_rows(
            rows, lambda r: (group_by_url[r.url], r.amount, r.day)
        ).values():
            n_distinct = max(
                map(len, group_rows(matching_rounds, lambda r: r.url).values())
            )
            deduplicated += matching_rounds[:n_distinct]
            duplicates += matching_rounds[n_distinct:]
        _, (n_rounds, _, total) = _summarize_rounds(deduplicated)
        duplicate_total = (
            None
            if total is None
            else sum((r.amount or 0 for r in duplicates), 0 * CENT)
        )
        yield *key, len({group_by_url[r.url] for r in rows}), n_rounds, total, len(
            duplicates
        ), duplicate_total
