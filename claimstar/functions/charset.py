"""Windows-1252 text read through Spark's ISO-8859-1 decoder.

Spark's CSV reader and `decode` accept ISO-8859-1 but not Windows-1252. The two
agree on every byte except 0x80-0x9F, which ISO-8859-1 maps to C1 control
characters and Windows-1252 to printable ones such as the curly apostrophe
(0x92). Decoding as ISO-8859-1 and then translating those 32 code points gives
the Windows-1252 text exactly. The five bytes Windows-1252 leaves undefined
keep their control characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimstar.functions.text import col


def _c1_translation() -> tuple[str, str]:
    source, target = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        source.append(chr(b))
        target.append(ch)
    return "".join(source), "".join(target)


C1_SOURCE, C1_TARGET = _c1_translation()


def repair_windows_1252(c: Column | str) -> Column:
    """Turn Latin-1 decoded text into the Windows-1252 text of the same bytes."""
    return F.translate(col(c), C1_SOURCE, C1_TARGET)


def as_latin1(c: Column | str) -> Column:
    """The text whose ISO-8859-1 bytes are the Windows-1252 bytes of `c`, for
    writing with Spark; reverses `repair_windows_1252`."""
    return F.translate(col(c), C1_TARGET, C1_SOURCE)


def decode_windows_1252(raw: Column | str) -> Column:
    """Decode a string column holding undecoded Windows-1252 bytes.

    Spark's text reader keeps a line's bytes as they are, so casting the value
    to binary recovers the file's bytes.
    """
    return repair_windows_1252(F.decode(col(raw).cast("binary"), "ISO-8859-1"))
