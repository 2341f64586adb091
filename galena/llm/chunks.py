"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last bytes decides where a text is cut, so an
edit moves only the boundaries next to it. Chunks shorter than the normal size
need a rarer hash value to end than longer ones, which keeps their sizes close
together. The fingerprint is the set of chunk digests with their lengths; how
much of one text's length lies in chunks of another measures containment.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALLEST, NORMAL, LARGEST = 16, 32, 128  # bytes of a chunk
RARE_BITS, COMMON_BITS = 6, 4  # zero bits that end a chunk before and after the normal size
DIGEST_BYTES = 5
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def boundaries(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8):  # after this, each hash covers the last 16 bytes
        rolled = hashes.copy()
        rolled[span:] += hashes[:-span] << np.uint32(span)
        hashes = rolled
    places = np.flatnonzero(hashes >> np.uint32(32 - COMMON_BITS) == 0)
    rare = (hashes[places] >> np.uint32(32 - RARE_BITS) == 0).tolist()
    ends, start = [], 0
    for end, is_rare in zip((places + 1).tolist(), rare):
        while end - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if end - start >= (SMALLEST if is_rare else NORMAL):
            ends.append(end)
            start = end
    while len(data) - start > LARGEST:
        start += LARGEST
        ends.append(start)
    return [*ends, len(data)] if start < len(data) else ends


def fingerprint(text: str | None) -> str:
    """The distinct chunks of a text in order of digest, each as a digest and
    a length, in base 64. Texts without characters have an empty one."""
    data = (text or "").encode("utf-8", "replace")
    ends = boundaries(data) if data else []
    digest = xxhash.xxh64_digest
    chunks = {digest(data[a:b])[:DIGEST_BYTES] + bytes([b - a]) for a, b in zip([0, *ends], ends)}
    return base64.b64encode(b"".join(sorted(chunks))).decode()


def containment(a: str, b: str) -> float:
    """The share of fingerprint ``a``, by length of its chunks, that is also
    in ``b``. Equal fingerprints give 1, an empty one nothing but itself."""
    if a == b:
        return 1.0
    size = DIGEST_BYTES + 1
    own, other = ({data[i:i + size] for i in range(0, len(data), size)} for data in map(base64.b64decode, (a, b)))
    weight = sum(chunk[-1] for chunk in own)
    return sum(chunk[-1] for chunk in own & other) / weight if weight else 0.0


def fingerprint_texts(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """The rows with fingerprints of some columns in place of their texts.

    ``texts`` maps each new column to the text column it replaces. NULL texts
    count as empty. All other columns stay as they are; those named like a new
    column are replaced by it. An empty table gives an empty one.
    """
    kept = [c for c in rows.columns if c not in texts.values() and c not in texts]

    def compute(batches):
        for batch in batches:
            prints = [pa.array(map(fingerprint, batch.column(len(kept) + i).to_pylist()), pa.string())
                      for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *prints], [*kept, *texts])

    source = rows.select(*kept, *texts.values())
    schema = source.select(*kept).schema
    for name in texts:
        schema = schema.add(name, "string")
    return source.mapInArrow(compute, schema)


def likeness(a: str, b: str):
    """Containment of fingerprint column ``a`` in fingerprint column ``b``."""
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(map(containment, a, b), dtype=float)

    return F.pandas_udf(compare, "double")(a, b)
