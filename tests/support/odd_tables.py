"""Small synthetic input tables that cover edge cases.

The data is skewed: one ticker, one URL and one name each make up about a third of their table.
"""

import datetime
import json
import math
import random
from decimal import Decimal

from tests.support.frames import write_table
from tests.support.page_model import INDEX_URL

BASE_URL = "http://www.startups.example"
TICKERS = [f"T{number:02}" for number in range(24)]
TICKERS += ["t00", " T01", "Ünï", "😀", "ＡＢ", "A" * 11, ""]
START_TIME = datetime.datetime(2012, 2, 20)


def _maybe_edge_case(rng, default, *edge_cases, rate=0.04):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _random_number(rng, default):
    return _maybe_edge_case(
        rng, default, None, math.nan, math.inf, -math.inf, 0.0, -default, 10 * default
    )


def _random_timestamp(rng):
    return START_TIME + datetime.timedelta(hours=12 * rng.randrange(40))


def _random_string(rng, alphabet, max_length):
    return "".join(rng.choices(alphabet, k=rng.randrange(max_length + 1)))


def eod_prices(rng):
    days = [
        datetime.date(2010, 12, 20) + datetime.timedelta(days=n)
        for n in range(0, 496, 3)
    ]
    days.append(datetime.date(2012, 3, 30))
    for ticker in TICKERS:
        price = 50.0
        for day in sorted(days):
            price = (
                50.0 if ticker == "T05" else round(price * rng.gauss(1.004, 0.02), 2)
            )
            is_halted = ticker == "T06" and day.month in (6, 7)
            for _ in range(
                0
                if is_halted
                else 14 if ticker == "T00" else _maybe_edge_case(rng, 1, 0, 2)
            ):
                delay = datetime.timedelta(
                    hours=_maybe_edge_case(rng, 18, 30, 2000, 14_000)
                )
                tick_rate = 0.5 * (ticker == "T00")
                quote = _maybe_edge_case(
                    rng, price, price + 0.5, price - 0.25, rate=tick_rate
                )
                adj_close = quote if ticker == "T05" else _random_number(rng, quote)
                loaded_at = datetime.datetime.combine(day, datetime.time()) + delay
                key = (
                    _maybe_edge_case(rng, value, None, rate=0.01)
                    for value in (day, ticker)
                )
                yield *key, _random_number(rng, quote), adj_close, loaded_at
    yield from [(datetime.date(2012, 3, 8), "T00", 70.0, 70.0, START_TIME)] * 700
    yield datetime.date(2012, 3, 8), "ONCE", 5.0, 5.0, START_TIME


def fiscal(rng):
    for ticker in [*TICKERS[:-2], "NOPRICE", "ONCE", None]:
        value = 10.0
        year_ends = [f"{year}-{rng.choice(['06', '12'])}" for year in range(2005, 2012)]
        for period in [*year_ends, "TTM"]:
            value = round(value * rng.gauss(1.1, 0.1), 1)
            for _ in range(12 if ticker == "T01" else _maybe_edge_case(rng, 1, 0, 2)):
                label = _maybe_edge_case(
                    rng, period, None, "ttm", "2011", "a label that is too long"
                )
                yield ticker, label, _random_number(rng, value)


def _document(rng, number):
    def maybe_corrupt(fields):
        if rng.random() < 0.06:
            del fields[rng.choice(list(fields))]
        return _maybe_edge_case(rng, fields, None, 7, [fields], json.dumps(fields))

    def make_round(index):
        amount = _maybe_edge_case(
            rng, 250_000 * rng.randint(1, 9), 0, None, " 12.5 ", "n/a", 2.7e7, rate=0.3
        )
        return {
            "raised_amount": _maybe_edge_case(rng, amount, 1e21, 0.125, -5, 10**15),
            "raised_currency_code": _maybe_edge_case(
                rng, "USD", "eur ", "", None, rate=0.2
            ),
            "funded_year": _maybe_edge_case(
                rng, 2004 + index + rng.randrange(4), None, 98, "2009"
            ),
            "funded_month": _maybe_edge_case(rng, rng.randint(1, 12), None, 13, "02"),
            "funded_day": _maybe_edge_case(rng, rng.randint(1, 31), None, 0),
            "investors": [{"name": "A, B } Fund", "raised_amount": 1}],
        }

    def make_office():
        state = rng.choice(["QA", "", None])
        country = rng.choice(["XAA", "XAA", "XAB", None])
        city = rng.choice(["Ulm", "ULM", "Él", ""])
        return {"city": city, "state_code": state, "country_code": country}

    site = rng.choice(
        [f"http://www.c{number}.example/", f"HTTPS://C{number // 2}.example//"]
    )
    fields = {
        "name": rng.choice(
            [f'Acme "{number % 30}", Inc.', f"acmé= {number % 30}\\", "[]", None]
        ),
        "profile_url": f"{BASE_URL}/company/c{number}",
        "homepage_url": _maybe_edge_case(
            rng, site, "parked.example", "", None, rate=0.3
        ),
        "total_money_raised": rng.choice(
            ["$0", "$1.5M", "$750k", "€2B", "£1.234M", "$5 ", None]
        ),
        "number_of_employees": rng.choice([3, 3, 3, 1.50, None]),
        "offices": _maybe_edge_case(
            rng, [maybe_corrupt(make_office()) for _ in range(rng.randrange(3))], "[]"
        ),
        "funding_rounds": _maybe_edge_case(
            rng,
            [maybe_corrupt(make_round(index)) for index in range(rng.randrange(7))],
            None,
            {},
        ),
    }
    text = json.dumps(
        maybe_corrupt(fields),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    malformed = (
        text[: rng.randrange(len(text))],
        text + "]",
        text + text,
        text[:-1] + ",}",
        "",
    )
    return _maybe_edge_case(
        rng, text, *malformed, text.replace("null", "NaN"), rate=0.15
    )


def _random_index_item(rng, number):
    link, name = f"/company/c{number}", f"Acme &amp; S&ouml;hne&#44; {number}"
    return rng.choice(
        [
            f'<li><a href="{link}">{name}</a></li>',
            f"<LI class=row>\n <A title='a > <li>' HREF=' {link} '><b>{name}</b>\t</A> (new)",
            f"<li><div><a data-href=/x href=..{link}>{name}</a></div><a href=/other>more</a>",
            f'<li>Group<ul><li><a href="{BASE_URL}{link}">{name}</a><li>Closed</ul>end</li>',
            f'<!-- <li><a href="/old">Old</a> --><li><a name="x">{name}</a></li>',
        ]
    )


def _random_company_page(rng, number):
    link = f"//api.startups.example/c{_maybe_edge_case(rng, number, 0, rate=0.3)}.js"
    links = [
        f'<a href="{link}">JSON</a>',
        f"<div><A HREF='http:{link}\n'>Raw <b>JS</b>ON</A></div><a href={link}>&#74;SON</a>",
        f'<a href="{link}" title="JSON">json</a><a name="api">JSON</a>',
        f'<a href="{link}?v=2&amp;part=all">JSON</a>',
    ]
    div_attr = _maybe_edge_case(
        rng, 'id="col3"', "ID=col3", "id='col3_old'", 'data-id="col3"', rate=0.3
    )
    return (
        '<script>write(\'<div id="col3"><a href="/ad.js">JSON</a>\')</script>'
        f'<a href="c{number + 7}#top">Rival</a><a href="/moved/{rng.randrange(30)}">Old</a>'
        f'<div {div_attr}><div>Share</div>{rng.choice(links)}</div><a href="/help">JSON</a>'
    )


def crawl_pages(rng):
    pages = [(INDEX_URL + "z", "<p>Back soon", None)]
    for suffix in ["a", "a", "a&page=2", "b", "c", "d", "e", "other", "b&page="]:
        numbers = (
            _maybe_edge_case(rng, rng.randrange(70), 0, rate=0.3) for _ in range(20)
        )
        items = "".join(_random_index_item(rng, number) for number in numbers)
        ad_table = '<table class="col2_table_listing wide"><tr><td><li><a href=/ad>Ad</a></table>'
        table = f"<table class=col2_table_listing><tr><td><ul>{items}</ul></table>"
        pages.append(
            (
                INDEX_URL + suffix,
                ad_table + table + table.replace("Acme", "Again"),
                None,
            )
        )
    for number in range(90):
        pages.append(
            (f"{BASE_URL}/company/c{number}", _random_company_page(rng, number), None)
        )
        url = f"http://api.startups.example/c{number}.js"
        versions = [_document(rng, number) for _ in range(3)]
        pages += [
            (url, rng.choice(versions), None)
            for _ in range(rng.randint(1, 3) if number else 150)
        ]
        pages.append((f"{url}?v=2&part=all", versions[0], None))
    for number in range(30):
        chain_ends = (
            f"{BASE_URL}/company/c80",
            f"{BASE_URL}/gone",
            f"{BASE_URL}/moved/{number}",
        )
        target = _maybe_edge_case(
            rng, f"{BASE_URL}/moved/{number + 1}", *chain_ends, rate=0.3
        )
        pages.append((f"{BASE_URL}/moved/{number}", None, target))
    for fetch_id, (url, html, redirect) in enumerate(pages):
        yield fetch_id, url, _maybe_edge_case(
            rng, html, None
        ), redirect, _random_timestamp(rng)


def recrawl_pages(rng):
    pages = []
    for number in range(0, 70, 2):
        new_page_url = f"http://new.example/org/c{number}"
        new_json_url = f"{BASE_URL}/v2/c{number}.js"
        bad_targets = (
            f"{BASE_URL}/moved/{number % 30}",
            f"{BASE_URL}/company/c{number}",
            f"{BASE_URL}/gone",
        )
        target = _maybe_edge_case(
            rng, new_page_url, "http://new.example/org/c0", *bad_targets, rate=0.4
        )
        relative_links = (
            '<div id=col3><a href="data.js">JSON</a><a href="./data.js">JSON</a></div>'
        )
        pages += [
            (f"{BASE_URL}/company/c{number}", rng.choice([None, "<p>Moved"]), target),
            (
                new_page_url,
                rng.choice([relative_links, _random_company_page(rng, number)]),
                None,
            ),
            (f"http://api.startups.example/c{number // 2}.js", None, new_json_url),
            (
                new_json_url,
                _document(rng, number),
                _maybe_edge_case(rng, None, new_json_url, rate=0.1),
            ),
        ]
    pages.append(("http://new.example/org/data.js", None, f"{BASE_URL}/v2/c4.js"))
    for fetch_id, page in enumerate(pages):
        yield fetch_id, *page, _maybe_edge_case(
            rng, START_TIME + datetime.timedelta(60), _random_timestamp(rng)
        )


def link_lines(rng):
    for line_id in range(120):
        url = f"http://api.startups.example/c{_maybe_edge_case(rng, rng.randrange(100), 0, rate=0.33)}.js"
        name = rng.choice(["Acme", "Acme, Inc.", 'Acme "X"', '12" Works'])
        edge_cases = (
            None,
            "",
            ",,",
            f"a,{BASE_URL},{url},",
            f'"a", "b", "{url}"',
            'a,""',
            "a,b",
        )
        yield line_id, _maybe_edge_case(
            rng, f'"{name}","{BASE_URL}","{url}"', *edge_cases, rate=0.3
        )


def _random_delimited_lines(rng, feed):
    if feed == "orders":
        headers = rng.choices(
            [" NAME", "id\t", "orderNumber", "Num", "num", "", "other"], k=5
        )
        values = ["7", " -12 ", "+0", "2147483647"] * 12 + [
            "",
            "2147483648",
            "1.0",
            "٣",
        ]
        return [headers] + [rng.choices(values, k=rng.randint(3, 6)) for _ in range(3)]
    if feed == "prices":
        adj_close_header = _maybe_edge_case(
            rng, "Adj Close", " Adj Close", "Close", rate=0.2
        )
        headers = ["SYMBOL", "date", "Close", "Volume", adj_close_header]
        days = ["2012-03-08", " 2012-03-30", "2013-01-02"] * 9 + [
            "2011-02-29",
            "2012-3-8",
        ]
        prices = ["50", "50.0 ", "+1.5", "70"] * 12 + ["1e2", ".5"]
        rows = (
            [
                rng.choice(["T00", "T05", "NEW"]),
                rng.choice(days),
                *rng.choices(prices, k=3),
            ]
            for _ in range(4)
        )
        return [headers] + [
            row[: _maybe_edge_case(rng, 5, 1, 3, rate=0.2)] for row in rows
        ]
    if feed == "statements":
        values = ["1,234.5", "(12.3)", "8.1%", "(8%)", "-7", "-", " "]
        values += ["(-1)", "(1)%", "--1", ",", "x"]
        headers = ["2009-12", "", "2010-12", " TTM ", "ttm", "2010-12", "Notes"]
        rows = [
            ["T01", "Revenue", *rng.choices(values, k=rng.randrange(7))]
            for _ in range(3)
        ]
        return [headers, *rows]
    address = ["Ann Example", "1 Main Road\r\nUlm", "ann@mail.example"]
    return [address[: rng.randint(1, 3)] for _ in range(3)]


def csv_files(rng):
    dialects = [(",", '"', "\\"), ("\t", "'", "\\"), ("|", None, None)]
    dialects += [("^", "]", "-"), ("😀", '"', None)]
    invalid_dialects = [(",", ",", None), (";;", "'", None)]
    for file_id in range(160):
        feed = rng.choice(["orders", "prices", "statements", "addresses"])
        separator, quote, escape = _maybe_edge_case(
            rng, rng.choice(dialects), *invalid_dialects
        )
        quote_str, skip_lines = quote or "", rng.choice([0, 0, 2])
        lines = ['a 12" preamble'] * skip_lines + [
            separator.join(
                _maybe_edge_case(rng, quote_str + text + quote_str, text, rate=0.3)
                for text in fields
            )
            for fields in _random_delimited_lines(rng, feed)
        ]
        body = rng.choice(["\n", "\r\n", "\r"]).join(lines)
        body += rng.choice(["", "\n", "\n", "\n\n", "\n" + quote_str])
        noise = _random_string(
            rng, ["a", " ", "\n", "\r", "𐀀", separator, quote_str, escape or ""], 30
        )
        body = _maybe_edge_case(rng, body, None, "", "x\n", noise, noise, rate=0.25)
        yield file_id, feed, separator, quote, escape, skip_lines, body, _random_timestamp(
            rng
        )


def statement_files(rng):
    charsets = ["UTF-8", "utf-16LE", "UTF-16BE", "iso-8859-1", "Windows-1252"]
    for file_id in range(120):
        separator, quote, escape = _maybe_edge_case(
            rng,
            (",", '"', "\\"),
            (";", None, "\\"),
            ("é", "'", None),
            (",", ",", None),
            rate=0.3,
        )
        quotes = [quote or ""] * 3 + [f" {quote}", ""]
        lines = [
            separator.join(rng.choice(quotes) + text + quotes[0] for text in fields)
            for fields in _random_delimited_lines(rng, "statements")
        ]
        alphabet = [
            "a",
            " ",
            "\n",
            "\r",
            "€",
            "😊",
            "\ufeff",
            "\ufffe",
            separator,
            quotes[0],
            "\\",
        ]
        text = rng.choice(["", "\ufeff"]) + "\r\n".join(
            [*lines, _random_string(rng, alphabet, 30)]
        )
        charset = rng.choice(charsets)
        data = text.encode(charset, "ignore")
        data += _maybe_edge_case(
            rng, b"", b"\x81", b"\xd8\xd8", b"\xed\xa0\x80", rate=0.2
        )
        charset_name = _maybe_edge_case(
            rng, charset, None, "UTF-8 ", "utf-16", "ıso-8859-1", rate=0.1
        )
        body = _maybe_edge_case(rng, data, None, b"")
        yield file_id, charset_name, separator, quote, escape, _maybe_edge_case(
            rng, 0, 1
        ), body, _random_timestamp(rng)


def large_file_blocks(rng):
    noise = "".join(
        rng.choices(["a", "é", ",", ",", '"', "\\", "\r\n", "\n", "\r"], k=4000)
    )
    text = f'\ufeffa 12" preamble\r\n\r\nname,address,email,notes\r\n{noise}'
    offsets = [0, *sorted(rng.choices(range(len(text)), k=900)), len(text)]
    for number, (start, end) in enumerate(zip(offsets, offsets[1:])):
        yield 150 * number - 500, text[start:end]


def csv_records(rng):
    for record_id in range(400):
        num = rng.choice(["5", " -7", "", "x", "2147483647"])
        well_formed = f'"Ann ""A"" Example",1,id{record_id},{num}'
        text = _maybe_edge_case(
            rng,
            _random_string(rng, 'a1 ,,""\\\n', 12),
            well_formed,
            well_formed,
            None,
            rate=0.4,
        )
        message = (record_id, rng.choice(["queue", None]), text, _random_timestamp(rng))
        yield from [message] * (_maybe_edge_case(rng, 1, 3) if record_id else 200)


def account_entries(rng):
    # 02:30 on this date falls in the daylight saving time (DST) gap in North American time zones.
    dst_gap_time = datetime.datetime(2012, 3, 11, 2, 30, 9, 999_999)
    for entry_id in range(-3, 80):
        name, remarks = (_random_string(rng, "a é,;\"'\\\r\n", 8) for _ in range(2))
        values = (
            *(name, rng.random() < 0.5, -128, 300, -1),
            *(Decimal(rng.choice(["0.5", "-1e15", "0"])), "EUR"),
            *(rng.choice([1e-300, 1e7, 0.1]), dst_gap_time.date(), "03:02:00"),
            *(rng.choice([dst_gap_time, START_TIME]), remarks),
            rng.choice([[], [None], ["a", None, ""]]),
            rng.choice([b"", b"\x00\xab"]),
        )
        yield entry_id, *(
            _maybe_edge_case(rng, value, None, rate=0.15) for value in values
        )


def key_inserts(rng):
    names = [f"n{number}" for number in range(40)] + [
        "N0",
        "n0 ",
        "",
        "😀" * 10,
        "é" * 11,
        None,
    ]
    for insert_id in range(90):
        yield insert_id, rng.randrange(-5, 30), rng.choice(names), rng.choice(
            [None, 2**31 - 1, -3]
        )


def key_lookups(rng):
    for request_id in range(300):
        name = rng.choice(["n1", f"n{rng.randrange(50)}", rng.choice([None, "", "N0"])])
        yield request_id, name, START_TIME


def documents(rng):
    alphabet = [
        "a",
        " ",
        ",",
        '"',
        '"',
        "\\",
        "\r",
        "\n",
        "#",
        "é",
        "\t",
        "\0",
        "\ufeff",
        "\\N",
    ]
    for doc_id in range(300):
        yield doc_id, *(
            _maybe_edge_case(rng, _random_string(rng, alphabet, 8), None)
            for _ in range(3)
        )


def pages(rng):
    urls = [
        "http://site.example/a/b?q=1#top",
        "https://site.example",
        "site.example/a",
        None,
    ]
    for page_id in range(40):
        items = "".join(
            _random_index_item(rng, number) for number in range(rng.randrange(4))
        )
        closing_tags = rng.choice(["</ul></nav></header>", "</header>", "</NAV>"])
        html = f"<li>Skip<header><nav id=top><ul>{items}{closing_tags}<nav><li>Footer</nav>"
        yield page_id, rng.choice(urls), _maybe_edge_case(
            rng, html, None, "", "<navbar><li>No", rate=0.2
        )


def write_edge_case_tables(folder, seed=0):
    generators = (
        eod_prices,
        crawl_pages,
        link_lines,
        csv_files,
        csv_records,
        account_entries,
    )
    generators += (statement_files, large_file_blocks, recrawl_pages)
    tables = {
        generate.__name__: generate
        for generate in (*generators, key_inserts, key_lookups, documents, pages)
    }
    tables |= {
        f"fiscal_{name}": fiscal for name in ("revenue", "fcf", "eps", "net_margin")
    }
    for name, generate in tables.items():
        rng = random.Random(f"{name} {seed}")
        rows = list(generate(rng))
        rng.shuffle(rows)
        for part in range(3):
            write_table(folder, name, rows[part::3], f"part-{part}")
