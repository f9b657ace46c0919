"""Language identification by compression.

A text is close to a language if it compresses well after samples of that
language.  Each language has a raw-content zstandard dictionary built from
labelled texts; a text is encoded once with each, in short blocks so that the
dictionary and not the text itself explains every part, and the language of
the smallest encoding is chosen.  Texts whose best two languages are nearly
equal are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

from .storage import map_batches, pieces, with_fields

UNKNOWN = "und"
BLOCK = 256  # bytes encoded at a time
LEVEL = 5
PIECE = 16  # words of a text that enter a dictionary together
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def normalised(text: str | None) -> bytes:
    """Lower-case words of letters, without direct repeats, joined by spaces."""
    found = _NOT_LETTERS.sub(" ", (text or "").lower()).split()
    return " ".join(w for w, before in zip(found, [None, *found]) if w != before).encode()


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     dictionary_bytes: int = 64_000, texts: int = 256,
                     seed: int = 5) -> dict[str, bytes]:
    """Dictionaries by language, of at most ``dictionary_bytes`` each.

    About ``texts`` different texts of each language are drawn by a seeded hash and cut,
    whole, into pieces of ``PIECE`` words.  The dictionary is filled with different pieces
    in a seeded order, so every part of a text has the same chance, and what many texts
    share counts once.  Rows without text or language are not used.  The sample is bounded
    by the number of languages, whatever the size of ``labelled``.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter(
        "lang is not null and text is not null").withColumn("_draw", F.xxhash64(F.lit(seed), "text"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("_draw")).collect()  # one row a language
    if not sizes:
        return {}
    size = F.create_map(*[F.lit(x) for row in sizes for x in row])[F.col("lang")]
    share = F.shiftrightunsigned("_draw", 11) / F.lit(float(1 << 53))
    drawn = rows.filter(share * size <= texts)
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}]+", " ")), " ")
    cut = F.transform(F.sequence(F.lit(1), F.size("_words"), F.lit(PIECE)),
                      lambda i: F.array_join(F.slice("_words", i, PIECE), " "))
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "piece"), "piece")
    chosen = (drawn.select("lang", words.alias("_words")).select("lang", F.explode(cut).alias("piece"))
              .filter("piece != ''").distinct().withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= dictionary_bytes // PIECE).orderBy("lang", "place").collect())
    samples: dict[str, list[bytes]] = {}
    for row in chosen:
        samples.setdefault(row["lang"], []).append(normalised(row["piece"]))
    joined = {lang: b" ".join(found)[:dictionary_bytes] for lang, found in samples.items()}
    return {lang: sample for lang, sample in joined.items() if len(sample) >= 8}


@lru_cache(maxsize=2)
def _encoders(samples: tuple[tuple[str, bytes], ...]) -> list:
    out = []
    for lang, sample in samples:
        shape = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=BLOCK, dict_size=len(sample), write_content_size=False,
            write_checksum=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        out.append((lang, zstandard.ZstdCompressor(dict_data=dictionary,
                                                   compression_params=shape).compress))
    return out


def classify(text: str | None, samples: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """Language, and margin over the second best (0 to 1)."""
    data = normalised(text)
    if not samples or not any(map(str.isalpha, data.decode())):
        return UNKNOWN, 0.0
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    sizes = sorted((sum(len(encode(b)) for b in blocks), lang)
                   for lang, encode in _encoders(samples))
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def identify_language(df: DataFrame, samples: dict[str, bytes], text_col: str = "text",
                      min_margin: float = 0.003) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``lang_accepted`` to ``df``.

    ``score`` is the share by which the best encoding is smaller than the
    second best.  A text is rejected if that is under ``min_margin``, which at few words
    means equal encodings, and if it has no letters or is null (``lang_pred`` is then
    ``und``).  Equal encodings go to the first language in alphabetical order.
    Existing columns of the new names are replaced.
    """
    fixed = tuple(sorted(samples.items()))
    new = ("lang_pred", "score", "lang_accepted")
    base = df.drop(*[c for c in df.columns if c.lower() in new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            found = [classify(t, fixed) for t in batch.column(text_col).to_pylist()]
            keep = [lang != UNKNOWN and score >= min_margin for lang, score in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array(keep, pa.bool_())],
                [*batch.schema.names, *new])

    return map_batches(base, run, with_fields(
        base, "lang_pred string, score double, lang_accepted boolean"))

