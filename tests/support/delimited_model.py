"""Character-by-character reference parser for verifying the delimited-file regex patterns."""

import contextlib
import datetime
import re
from collections import defaultdict
from functools import partial

CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(33)))
CHARSETS = ("utf-8", "utf-16le", "utf-16be", "iso-8859-1", "windows-1252")


def split_fields(text, separator=",", quote='"', escape="\\", space=" \t\n\v\f\r"):
    if text is None:
        return None
    fields = []
    chars = []
    field_start = 0
    in_quotes = False
    pos = 0
    while pos < len(text):
        char = text[pos]
        next_char = text[pos + 1 : pos + 2]
        is_doubled_quote = char == next_char == quote and pos > field_start
        if is_doubled_quote or (char == escape and next_char in (quote, escape)):
            chars.append(next_char)
            pos += 1
        elif char == quote:
            in_quotes = not in_quotes
            if in_quotes and not text[field_start:pos].strip(space):
                chars = []
            elif in_quotes or next_char not in ("", separator):
                chars.append(char)
        elif char == separator and not in_quotes:
            fields.append("".join(chars))
            chars, field_start = [], pos + 1
        elif char != escape:
            chars.append(char)
        pos += 1
    return None if in_quotes else [*fields, "".join(chars)]


def split_strictly(text, separator=",", quote='"', escape="\\"):
    if text is None:
        return None
    fields = [""]
    in_quotes = False
    remaining = list(reversed(text))
    while remaining:
        char = remaining.pop()
        if not in_quotes:
            in_quotes = char == quote
            fields += [""] * (char == separator)
        elif (char, *remaining[-1:]) in (
            (quote, quote),
            (escape, quote),
            (escape, escape),
        ):
            fields[-1] += remaining.pop()
        elif char == quote:
            in_quotes = False
        elif char != escape:
            fields[-1] += char
    return None if in_quotes else fields


SPLITTERS = {
    None: split_fields,
    "strict": split_strictly,
    "keep_space": partial(split_fields, space=""),
}


def read_file(file):
    """Return the file's parse status and a (fields, raw text) pair for each record."""
    dialect = [file["sep_char"], file["quote_char"], file["escape_char"]]
    dialect_chars = [char for char in dialect if char is not None]
    if file["body"] is None:
        return "no_body", []
    if any(len(char) != 1 for char in dialect_chars) or len(set(dialect_chars)) != len(
        dialect_chars
    ):
        return "bad_dialect", []
    lines = re.split("\r\n|\r|\n", file["body"])
    if lines[-1] == "":
        lines.pop()
    records, pending = [], []
    for line in lines[max(file["skip_lines"], 0) :]:
        pending.append(line)
        if (
            fields := SPLITTERS[file.get("quote_mode")]("\n".join(pending), *dialect)
        ) is not None:
            records.append((fields, "\n".join(pending)))
            pending = []
    return "cut_off" if pending else "ok" if records else "empty", records


def read_records(file):
    return [fields for fields, _ in read_file(file)[1]]


def read_files(files):
    return [
        (f["file_id"], n, fields)
        for f in files
        for n, fields in enumerate(read_records(f), 1)
    ]


def decoded(files):
    for file in files:
        charset, body = file["charset_name"] or "", None
        if (
            charset.encode().lower().decode() in CHARSETS
            and file["body_bytes"] is not None
        ):
            with contextlib.suppress(UnicodeDecodeError):
                body = file["body_bytes"].decode(charset).removeprefix("\ufeff")
        yield {**file, "feed": "statements", "body": body}


def read_encoded_files(files):
    return read_files(decoded(files))


def read_in_quote_modes(files):
    for mode in ("strict", "keep_space"):
        records = read_files({**file, "quote_mode": mode} for file in decoded(files))
        yield from ((mode, *record) for record in records)


def contacts(blocks):
    text = "".join(
        block["block_text"] for block in sorted(blocks, key=lambda b: b["block_id"])
    )
    lines = re.split("\r\n|\r|\n", text)[2:]
    records = []
    in_quotes = False
    for line in lines[: -1 if lines[-1] == "" else None]:
        if in_quotes:
            records[-1].append(line)
        else:
            records.append([line])
        in_quotes ^= re.sub(r'\\["\\]', "", line).count('"') % 2 == 1
    for number, record in enumerate(records[1 : -1 if in_quotes else None], 2):
        yield number, *(split_fields("\n".join(record)) + [None] * 3)[:4]


def audit(files):
    first_file_ids = {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        status, records = read_file(file)
        original_id = first_file_ids.setdefault(
            (file["feed"], file["body"]), file["file_id"]
        )
        is_duplicate = original_id != file["file_id"] and file["body"] is not None
        n_ragged = sum(len(fields) != len(records[0][0]) for fields, _ in records)
        n_multiline = sum("\n" in raw for _, raw in records)
        counts = (len(records), n_ragged, n_multiline)
        yield file["file_id"], file["feed"], status, *counts, (
            original_id if is_duplicate else None
        )


def _make_validating_converter(pattern, convert):
    def converter(text):
        if not re.fullmatch(pattern, text.strip(CONTROL_AND_SPACE_CHARS)):
            raise ValueError(text)
        return convert(text.strip(CONTROL_AND_SPACE_CHARS))

    return converter


def _to_int32(text):
    if not -(2**31) <= int(text) < 2**31:
        raise ValueError(text)
    return int(text)


to_int = _make_validating_converter("[+-]?[0-9]+", _to_int32)
to_price = _make_validating_converter(r"[+-]?[0-9]+(\.[0-9]+)?", float)
to_date = _make_validating_converter(
    "[0-9]{4}-[0-9]{2}-[0-9]{2}", datetime.date.fromisoformat
)


def _import_by_header(files, feed, converters, strip_chars):
    for file in files:
        records = read_records(file) if file["feed"] == feed else []
        rows = []
        try:
            for number, fields in enumerate(records[1:], 2):
                values = dict.fromkeys(converters)
                for header, text in zip(records[0], fields):
                    if (name := header.strip(strip_chars).lower()) in converters:
                        values[name] = converters[name](text)
                rows.append((file["file_id"], number, *values.values()))
        except ValueError:
            continue
        yield from rows


def orders(files):
    converters = {"name": str, "id": str, "ordernumber": str, "num": to_int}
    return list(_import_by_header(files, "orders", converters, CONTROL_AND_SPACE_CHARS))


def prices(files):
    converters = {
        "symbol": str,
        "date": to_date,
        "close": to_price,
        "adj close": to_price,
    }
    return list(_import_by_header(files, "prices", converters, ""))


def get_latest_prices(files, n_required):
    """Return the latest row per ticker and date whose first ``n_required`` fields are non-null."""
    received_at = {file["file_id"]: file["received_at"] for file in files}
    rows = sorted(prices(files), key=lambda row: (received_at[row[0]], row[0], row[1]))
    return {row[2:4]: row for row in rows if None not in row[2 : 2 + n_required]}


def _parse_statement_amount(text):
    if text in ("", "-"):
        return None, False
    text, sign = text.replace(",", ""), 1
    if text.startswith("(") and text.endswith(")"):
        text, sign = text[1:-1], -1
    elif text.startswith("-"):
        text, sign = text[1:], -1
    text = text.removesuffix("%")
    return (
        (sign * float(text), False)
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text)
        else (None, True)
    )


def statements(files):
    for file in files:
        records = read_records(file) if file["feed"] == "statements" else []
        for number, fields in enumerate(records[1:], 2):
            for position, (header, text) in enumerate(zip(records[0], fields), 1):
                period = header.strip(CONTROL_AND_SPACE_CHARS)
                if position > 2 and re.fullmatch("TTM|[0-9]{4}-[0-9]{2}", period):
                    amount = _parse_statement_amount(
                        text.strip(CONTROL_AND_SPACE_CHARS)
                    )
                    yield file["file_id"], number, position, *fields[
                        :2
                    ], period, *amount


def addresses(files):
    records = read_files([file for file in files if file["feed"] == "addresses"])
    return [
        (file_id, number, *(fields + [None] * 2)[:3])
        for file_id, number, fields in records
    ]


def order_message(message):
    """Parse an order message into a typed row, or return None if it is invalid."""
    if (fields := split_fields(message["record_text"])) is None:
        return None
    name, _, order_id, num = (fields + [None] * 3)[:4]
    try:
        return (
            message["record_id"],
            name,
            order_id,
            None if num is None else to_int(num),
        )
    except ValueError:
        return None


def order_totals(messages):
    rows_by_day = defaultdict(list)
    for message in {message["record_id"]: message for message in messages}.values():
        rows_by_day[message["sent_at"].date()].append(order_message(message))
    for day, rows in rows_by_day.items():
        valid_rows = [row for row in rows if row]
        yield day, len(valid_rows), len(rows) - len(valid_rows), sum(
            row[3] or 0 for row in valid_rows
        )
