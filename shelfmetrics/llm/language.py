"""Language identification by compression.

Each language has a Zstandard raw-content dictionary, which is plain sample text. A document belongs to the
language whose dictionary encodes it in the fewest bytes, unless another one comes too close. Case,
digits and punctuation say little about the language, and are levelled out first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfmetrics.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    get_bytes_and_offsets,
)
from shelfmetrics.llm.frames import collect_bounded, select_id_and_text, unpacked
from shelfmetrics.operators.joins import broadcast_if_small, repartition_if_few_files
from shelfmetrics.operators.ordered import top_n_per_group
from shelfmetrics.session import create_local_df

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# A text is encoded in independent windows. In one go, a long text would become its own dictionary in any language.
_WINDOW_BYTES = 2048


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of the texts in lower case, with one space for each run of ASCII other than letters."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    kept = np.append(letter, True)
    kept[1:] |= letter
    kept[offsets] = True
    dropped = np.flatnonzero(~kept)
    return np.where(letter, data, np.uint8(ord(" ")))[
        kept[:-1]
    ], offsets - np.searchsorted(dropped, offsets)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Matches of four bytes let short function words and endings count.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_WINDOW_BYTES,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    # Zstandard ignores a dictionary of fewer than eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _classify(
    batches: Iterator[pa.Array], dictionaries: dict[str, bytes]
) -> Iterator[pa.Array]:
    languages = pa.array(list(dictionaries) or [UNDETERMINED])
    # With fewer than two languages, the runner-up is no dictionary at all.
    contents = [*dictionaries.values(), b"", b""][: max(2, len(languages))]
    compressors = list(map(_build_compressor, contents))
    for texts in batches:
        data, offsets = _plain(texts)
        windows = np.maximum(-(-np.diff(offsets) // _WINDOW_BYTES), 1)
        starts = np.repeat(offsets[:-1], windows) + _WINDOW_BYTES * expand_ranges(
            0 * windows, windows
        )
        parts = np.split(data, starts[1:])
        sizes = np.array(
            [
                [len(compressor.compress(part)) for part in parts]
                for compressor in compressors
            ]
        )
        sizes = np.add.reduceat(sizes, lengths_to_offsets(windows)[:-1], axis=1)
        best = sizes[: len(languages)].argmin(axis=0)
        score = 1 - sizes[: len(languages)].min(axis=0) / np.sort(sizes, axis=0)[1]
        yield pa.StructArray.from_arrays(
            [languages.take(best), pa.array(score)], ["lang", "score"]
        )


@dataclass(frozen=True)
class LanguageModel:
    """The dictionary of each language, the most common language first."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        excerpts: int = 512,
        excerpt_chars: int = 512,
        seed: int = 0,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Learn from the rows that have a ``lang`` and a ``text`` with a letter.

        The sample is bounded: for each language, ``excerpts`` different excerpts of ``excerpt_chars``
        characters, from documents and places that a seeded hash picks. More than ``max_languages``
        languages are an error. An empty table, or one without such rows, gives a model that knows no language.
        """
        rows = select_id_and_text(labelled, col("lang").cast("string"))
        rows = rows.where(col("lang").isNotNull() & _has_letter(col("text")))
        counts = dict(
            collect_bounded(rows.groupBy("lang").count(), max_languages, "languages")
        )
        # Thinning during the scan keeps all but a few times the sample out of the shuffle.
        strides = [
            (lang, max(1, count // (4 * excerpts))) for lang, count in counts.items()
        ]
        strides = broadcast_if_small(
            create_local_df(rows.sparkSession, strides, "lang string, stride long"),
            len(counts),
        )
        lot = xxhash64(lit(seed), "doc_id", "text")
        places = greatest(length("text") - excerpt_chars + 1, lit(1))
        excerpt = substring(
            "text",
            (pmod(xxhash64(lit(seed), "text"), places) + 1).cast("int"),
            excerpt_chars,
        )
        drawn = (
            rows.join(strides, "lang")
            .where(lot % col("stride") == 0)
            .select("lang", excerpt.alias("excerpt"))
        )
        sample = top_n_per_group(
            drawn.distinct(),
            ["lang"],
            [xxhash64(lit(seed), "excerpt"), "excerpt"],
            excerpts,
        )

        parts = {
            lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))
        }
        for row in sorted(sample.collect(), key=lambda row: row.place):
            parts[row.lang].append(row.excerpt)
        return cls(
            {
                lang: _plain(pa.array([" ".join(each)]))[0].tobytes()
                for lang, each in parts.items()
            }
        )

    def _guesses(self, documents: DataFrame, min_margin: float) -> DataFrame:
        dictionaries = self.dictionaries

        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _classify(batches, dictionaries)

        # Marked like this, the function is not evaluated a second time for a filter on its result.
        guess = arrow_udf(classify, "lang string, score double").asNondeterministic()
        text = col("text").cast("string")
        legible = coalesce(_has_letter(text), lit(False)) & lit(bool(dictionaries))
        guessed = repartition_if_few_files(documents, "text").select(
            struct("*").alias("row"),
            legible.alias("legible"),
            guess(text).alias("guess"),
        )
        return guessed.select(
            "row",
            when(col("legible"), col("guess.lang"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(col("legible"), col("guess.score")).otherwise(0.0).alias("score"),
            (~col("legible") | (col("guess.score") < min_margin)).alias("rejected"),
        )

    def identify(
        self, documents: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` to every row, from its whole ``text`` alone.

        The score, from 0 to 1, is the share of the runner-up's bytes that the best language saves. Below
        ``min_margin`` the row is rejected, but keeps its best guess; a tie goes to the more common language.
        A text that is null or has no letter, and any text if nothing was learnt, is ``und`` with score 0
        and rejected. Repeated rows stay, columns with the added names are replaced, and no rows give no rows.
        """
        guesses = self._guesses(documents, min_margin)
        return unpacked(
            guesses, **{name: col(name) for name in ("lang_pred", "score", "rejected")}
        )

    def accepted(
        self, documents: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """The rows that ``identify`` does not reject, with all their columns unchanged."""
        return unpacked(self._guesses(documents, min_margin).where("NOT rejected"))
