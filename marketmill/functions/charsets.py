"""Character encodings backed by Python codecs, for reading and writing files.

Spark natively supports only Unicode and ISO 8859-1, so other encodings are handled by Arrow UDFs.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from marketmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# These encodings carry state across lines, so lines cannot be decoded independently.
_STATEFUL_ENCODINGS = ("iso2022", "utf-7", "hz", "idna", "punycode")


@dataclass(frozen=True)
class Charset:
    """A stateless encoding in which each line can be encoded and decoded independently."""

    codec: str

    @classmethod
    def named(cls, name: str) -> Charset:
        """Look up a charset by case-insensitive name. UTF-16 and UTF-32 must specify byte order."""
        try:
            codec = codecs.lookup(name).name
            implicit_bom = "".encode(name)
        except LookupError:
            raise ValueError(f"{name!r} is not a character encoding") from None
        if implicit_bom or codec.startswith(_STATEFUL_ENCODINGS):
            raise ValueError(
                f"{name} depends on earlier bytes; name one like UTF-8 or UTF-16LE"
            )
        return cls(codec)

    @property
    def unit_bytes(self) -> int:
        """The code unit size in bytes. Every character starts at a multiple of this size."""
        return len(self.encode("\n"))

    @property
    def byte_order_mark(self) -> bytes:
        """The encoded BOM (U+FEFF), or empty bytes if the encoding cannot represent it."""
        return "\N{ZERO WIDTH NO-BREAK SPACE}".encode(self.codec, "ignore")

    def encode(self, text: str) -> bytes:
        """Encode ``text``, replacing each unsupported code point with a question mark."""
        return text.encode(self.codec, "replace")

    def try_decode(self, data: bytes) -> str | None:
        """Decode ``data``, returning None if it contains an invalid byte sequence."""
        try:
            return data.decode(self.codec)
        except UnicodeDecodeError:
            return None

    def decoded(self, data: Column) -> Column:
        """Apply :meth:`try_decode` to a column of non-null file contents, stripping any BOM."""

        @arrow_udf("string")
        def decode_batch(batch: pa.Array) -> pa.Array:
            contents = (
                value.as_py().removeprefix(self.byte_order_mark) for value in batch
            )
            return pa.array(map(self.try_decode, contents), pa.string())

        return decode_batch(data)

    def encoded(self, text: Column) -> Column:
        """Apply :meth:`encode` to non-null strings, returning a ``(data, n_replaced)`` struct."""

        @arrow_udf("data binary, n_replaced int")
        def encode_batch(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            data = list(map(self.encode, texts))
            replacement_counts = [
                d.decode(self.codec).count("?") - t.count("?")
                for d, t in zip(data, texts)
            ]
            fields = pa.array(data, pa.binary()), pa.array(
                replacement_counts, pa.int32()
            )
            return pa.StructArray.from_arrays(fields, ["data", "n_replaced"])

        return encode_batch(make_valid_utf8(text))
