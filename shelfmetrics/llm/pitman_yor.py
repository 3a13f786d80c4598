"""Document scoring with a hierarchical Pitman-Yor bigram language model.

Each context word has a Chinese restaurant process (CRP) whose customers are the words that follow it. Each
table sends one customer to a parent restaurant shared by all contexts, which backs off to a uniform distribution
over the vocabulary plus one unknown word. Seating arrangements are drawn by Gibbs sampling, and the predictive
probabilities are averaged over several sweeps.

The model is fully distributed. Each bigram that occurs more than once is assigned to one of the document blocks
that contain it. In each sweep, all blocks resample their bigrams in parallel using the restaurant totals from
the previous sweep, then exchange the updated totals. Words and bigrams are identified by 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfmetrics.llm.arrays import (
    distinct_hashes,
    each_row,
    split_and_hash_words,
    mix64,
    lengths_to_offsets,
    rebatch_by_size,
    run_offsets,
)
from shelfmetrics.llm.exchange import (
    MESSAGE_SCHEMA,
    Arrays,
    Replies,
    process_requests,
    build_requests,
    serialize_arrays,
    new_block_id,
    sum_by_group,
    deserialize_arrays,
    map_blocks_with_replies,
)
from shelfmetrics.llm.frames import Store, select_id_and_text, interim_tables, stored
from shelfmetrics.llm.seating import sample_table_counts
from shelfmetrics.operators.joins import repartition_if_few_files

_BLOCK_SCHEMA = "block long, body binary"
_SCORE_SCHEMA = (
    "doc_id long, in_training boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double"
)

# End-of-text token, which also serves as the context for the first word of each document.
_BOUNDARY_HASH = np.zeros(1, np.uint64)

_PAIR_REQUEST_DTYPE = np.dtype([("key", "<u8"), ("amount", "<i8")])
_PAIR_RESPONSE_DTYPE = np.dtype([("total", "<i8"), ("in_charge", "?")])
_WORD_COUNT_FIELDS = [
    ("occurrences", "<i8"),
    ("context_tables", "<i8"),
    ("parent_customers", "<i8"),
]
_WORD_REQUEST_DTYPE = np.dtype([("key", "<u8"), *_WORD_COUNT_FIELDS, ("on_menu", "?")])
_WORD_RESPONSE_DTYPE = np.dtype(
    [*_WORD_COUNT_FIELDS, ("parent_tables", "<i8"), ("on_menu", "?")]
)


class _Parent(NamedTuple):
    """Training data size and parent restaurant totals after a sweep."""

    tokens: int
    distinct_words: int
    customers: int
    tables: int

    @classmethod
    def of(cls, replies: DataFrame) -> "_Parent":
        sums = replies.agg(
            *(F.sum(col("figures")[index]) for index in range(len(cls._fields)))
        ).first()
        return cls(*(value or 0 for value in sums))


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(rebatch_by_size(batches, "text", block_bytes)):
        hashes, words, lengths = split_and_hash_words(batch["text"])
        vocabulary, vocab_index = distinct_hashes(
            np.concatenate([hashes, _BOUNDARY_HASH])
        )
        body = serialize_arrays(
            vocabulary=vocabulary,
            tokens=vocab_index.astype(np.int32)[
                np.insert(words, np.cumsum(lengths), len(hashes))
            ],
            lengths=lengths + 1,
            in_training=batch["in_training"].to_numpy(zero_copy_only=False),
            doc_ids=batch["doc_id"].fill_null(0).to_numpy(),
            lacks_id=batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
        )
        yield pa.record_batch({"block": [new_block_id(batch_index)], "body": [body]})


def _pair_keys(block: Arrays) -> np.ndarray:
    """Return the hash key of the bigram ending at each token in the block."""
    return mix64(block["vocabulary"]).take(np.roll(block["tokens"], 1)) + block[
        "vocabulary"
    ].take(block["tokens"])


def _distinct_pairs(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's sorted distinct bigram keys and the index of the bigram ending at each token."""
    return distinct_hashes(_pair_keys(block))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest signed integer dtype that fits them."""
    return counts.astype(np.min_scalar_type(-1 - counts.max(initial=0)))


def _count_occurrences(block: Arrays, group_ids: np.ndarray, count: int) -> np.ndarray:
    """Count the occurrences of each of ``count`` words or bigrams in the block's training documents."""
    return sum_by_group(
        group_ids, np.repeat(block["in_training"], block["lengths"]), count
    )


def _request_pair_counts(
    batches: Iterator[pa.RecordBatch], owners: int
) -> Iterator[pa.RecordBatch]:
    for block_id, body in each_row(batches, 1):
        keys, pair_index = _distinct_pairs(block := deserialize_arrays(body))
        requests = np.rec.fromarrays(
            [keys, _count_occurrences(block, pair_index, len(keys))],
            _PAIR_REQUEST_DTYPE,
        )
        yield from build_requests(block_id, requests, owners).to_batches()


def _aggregate_pair_counts(questions: np.ndarray) -> tuple[np.ndarray, list]:
    """Return each bigram's global total, and assign it to an arbitrary requesting block if the total exceeds one."""
    keys, pair_index = distinct_hashes(questions["key"])
    totals = sum_by_group(pair_index, questions["amount"])[pair_index]
    candidates = np.random.default_rng(0).permutation(np.flatnonzero(totals > 1))
    assignee = np.full(len(keys), -1)
    assignee[pair_index[candidates]] = candidates
    return (
        np.rec.fromarrays(
            [totals, assignee[pair_index] == np.arange(len(pair_index))],
            _PAIR_RESPONSE_DTYPE,
        ),
        [],
    )


def _build_sampler_state(block_id: int, block: Arrays, counted: Replies) -> pa.Table:
    """Build a block's sampler state: its assigned bigrams and the fixed table counts of its singleton bigrams."""
    (keys, pair_index), counts, words = (
        _distinct_pairs(block),
        counted.answers(_PAIR_RESPONSE_DTYPE),
        block["tokens"],
    )
    is_singleton = (counts["total"] == 1)[pair_index] & np.repeat(
        block["in_training"], block["lengths"]
    )
    pair_positions = np.empty(len(keys), np.int32)
    pair_positions[pair_index] = np.arange(len(pair_index))
    assigned_positions = pair_positions[counts["in_charge"]]
    is_active = np.zeros(len(block["vocabulary"]), bool)
    is_active[words[assigned_positions - 1]] = is_active[words[assigned_positions]] = (
        True
    )
    active_index = np.cumsum(is_active, dtype=np.int32) - 1
    body = serialize_arrays(
        vocabulary=block["vocabulary"],
        occurrences=_downcast_counts(_count_occurrences(block, words, len(is_active))),
        lone_in_context=_downcast_counts(
            sum_by_group(np.roll(words, 1), is_singleton, len(is_active))
        ),
        lone_of_word=_downcast_counts(
            sum_by_group(words, is_singleton, len(is_active))
        ),
        on_menu=is_active,
        context=active_index[words[assigned_positions - 1]],
        word=active_index[words[assigned_positions]],
        customers=counts["total"][counts["in_charge"]],
    )
    return pa.table({"block": [block_id], "body": [body]})


def _request_seating(
    block_id: int, block: Arrays, counted: Replies, last_sweep: Replies, owners: int
) -> pa.Table:
    """Request the sampled table counts of repeated bigrams. Only the assigned block contributes to each total."""
    counts = counted.answers(_PAIR_RESPONSE_DTYPE)
    extra_tables = np.zeros(len(counts), np.int64)
    extra_tables[counts["in_charge"]] = last_sweep.note()["further_tables"]
    repeated = np.flatnonzero(counts["total"] > 1)
    keys = np.sort(_pair_keys(block))
    requests = np.rec.fromarrays(
        [keys[run_offsets(keys)[repeated]], extra_tables[repeated]], _PAIR_REQUEST_DTYPE
    )
    return build_requests(block_id, requests, owners)


@dataclass(frozen=True)
class _HierarchicalCRP:
    """Hyperparameters for the context and parent restaurants, and the Gibbs sampler settings.

    The first ``burn_in`` sweeps are discarded and the next ``samples`` sweeps are averaged.
    """

    discount: float = 0.85
    strength: float = 5.0
    parent_discount: float = 0.7
    parent_strength: float = 5.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError("strengths and the number of samples must be positive")

    def _lots(self, keys: np.ndarray, sweep: int) -> np.ndarray:
        return mix64(
            keys
            ^ np.random.SeedSequence([self.seed, sweep]).generate_state(1, np.uint64)
        )

    def _parent_probabilities(
        self, word_stats: np.ndarray, parent: _Parent
    ) -> np.ndarray:
        discounted_counts = (
            word_stats["parent_customers"]
            - self.parent_discount * word_stats["parent_tables"]
        )
        return (discounted_counts + self._parent_opening(parent)) / (
            self.parent_strength + parent.customers
        )

    def _parent_opening(self, parent: _Parent) -> float:
        return (self.parent_strength + self.parent_discount * parent.tables) / (
            parent.distinct_words + 1
        )

    def reseat(
        self,
        block_id: int,
        state: Arrays,
        prev_replies: Replies,
        sweep: int,
        parent: _Parent,
        owners: int,
    ) -> pa.Table:
        prev_counts = prev_replies.note()
        word_stats = prev_replies.answers(_WORD_RESPONSE_DTYPE)
        word_stats = word_stats.compress(word_stats["on_menu"])
        vocabulary = state["vocabulary"][state["on_menu"]]
        context_ids = state["context"]
        word_ids = state["word"]
        parent_probs = self._parent_probabilities(word_stats, parent)[word_ids]
        other_tables = word_stats["context_tables"][context_ids] - prev_counts["tables"]
        tables = sample_table_counts(
            state["customers"],
            (self.strength + self.discount * other_tables) * parent_probs,
            self.discount * parent_probs,
            self.discount,
            self._lots(mix64(vocabulary[context_ids]) + vocabulary[word_ids], sweep),
        )
        extra_tables = prev_counts["further_tables"] + (tables - 1) * (
            sweep > self.burn_in
        )
        return _report_table_counts(block_id, state, tables, extra_tables, owners)

    def reseat_parent(
        self, questions: np.ndarray, sweep: int, parent: _Parent | None
    ) -> tuple[np.ndarray, list]:
        keys, word_ids = distinct_hashes(questions["key"])
        occurrences, context_tables, customers = (
            sum_by_group(word_ids, questions[name]) for name, _ in _WORD_COUNT_FIELDS
        )
        tables = np.minimum(customers, 1)
        if parent:
            new_table_weight = np.full(len(keys), self._parent_opening(parent))
            tables = sample_table_counts(
                customers,
                new_table_weight,
                0 * new_table_weight,
                self.parent_discount,
                self._lots(~keys, sweep),
            )
        columns = [
            occurrences,
            context_tables,
            customers,
            tables,
            np.zeros(len(keys), bool),
        ]
        responses = np.asarray(np.rec.fromarrays(columns, _WORD_RESPONSE_DTYPE)).take(
            word_ids
        )
        responses["on_menu"] = questions["on_menu"]
        return responses, [
            occurrences.sum(),
            np.count_nonzero(occurrences),
            customers.sum(),
            tables.sum(),
        ]

    def score_block(
        self,
        _: int,
        block: Arrays,
        counted: Replies,
        table_counts: Replies,
        *sweeps: Replies,
        parents: Sequence[_Parent],
    ) -> pa.Table:
        customers = counted.answers(_PAIR_RESPONSE_DTYPE)["total"]
        word_ids = block["tokens"].astype(np.intp)
        mean_tables = np.minimum(customers, 1.0)
        mean_tables[customers > 1] += (
            table_counts.answers(_PAIR_RESPONSE_DTYPE)["total"] / self.samples
        )
        weight = (customers - self.discount * mean_tables)[_distinct_pairs(block)[1]]
        context_ids = np.roll(word_ids, 1)
        for sweep, parent in zip(sweeps, parents, strict=True):
            word_stats = sweep.answers(_WORD_RESPONSE_DTYPE)
            new_table_weight = (
                self.strength + self.discount * word_stats["context_tables"]
            ) / self.samples
            weight += (
                new_table_weight[context_ids]
                * self._parent_probabilities(word_stats, parent)[word_ids]
            )

        occurrences = word_stats["occurrences"]
        lengths = block["lengths"]
        sum_per_doc = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
        score = sum_per_doc(
            np.log10(weight / (self.strength + occurrences[context_ids]))
        )
        unigram_log_probs = np.log10(
            (occurrences + 1) / (parent.tokens + parent.distinct_words + 1)
        )
        return pa.table(
            {
                "doc_id": pa.array(block["doc_ids"], mask=block["lacks_id"]),
                "in_training": block["in_training"],
                "n_tokens": lengths,
                "n_known": sum_per_doc(np.minimum(occurrences, 1)[word_ids]),
                "train_tokens": np.full(len(lengths), parent.tokens),
                "base_score": sum_per_doc(unigram_log_probs[word_ids]),
                "score": score,
                "perplexity": 10 ** (-score / lengths),
            }
        )


class PitmanYor(_HierarchicalCRP):
    """Pitman-Yor bigram language model, with the Spark jobs that fit it and score documents."""

    @property
    def _for_tasks(self) -> _HierarchicalCRP:
        """Return a base-class copy that can be shipped to executors.

        A class is serialized with all its methods, and this subclass's methods depend on the rest of the package.
        """
        return _HierarchicalCRP(**asdict(self))

    def _sample(
        self, states: DataFrame, owners: int, store_sample: Store
    ) -> list[tuple[DataFrame, _Parent]]:
        """Run the Gibbs sampler, starting from one table per bigram.

        Returns the replies and parent totals of each sweep after burn-in.
        """
        with interim_tables(states.sparkSession) as store, ExitStack() as burn_in_stack:
            states, store_burn_in = store(states), burn_in_stack.enter_context(
                interim_tables(states.sparkSession)
            )
            requests, parent, samples = (
                states.mapInArrow(
                    partial(_initialize_seating, owners=owners), MESSAGE_SCHEMA
                ),
                None,
                [],
            )
            for sweep in range(1 + self.burn_in + self.samples):
                handler = partial(
                    self._for_tasks.reseat_parent, sweep=sweep, parent=parent
                )
                # A burn-in sweep only feeds the next sweep, so each block needs just the words in its assigned bigrams.
                replies = process_requests(
                    requests,
                    _WORD_REQUEST_DTYPE,
                    handler,
                    None if sweep > self.burn_in else "on_menu",
                )
                replies = (
                    store_sample(replies)
                    if sweep > self.burn_in
                    else store_burn_in(replies)
                )
                parent = _Parent.of(replies)
                if sweep > self.burn_in:
                    samples.append((replies, parent))
                    burn_in_stack.close()
                resample = partial(
                    self._for_tasks.reseat,
                    sweep=sweep + 1,
                    parent=parent,
                    owners=owners,
                )
                requests = map_blocks_with_replies(
                    states, [replies], resample, MESSAGE_SCHEMA
                )
            return samples

    def score(
        self, documents: DataFrame, in_training: Column, block_bytes: int = 6 * 2**20
    ) -> DataFrame:
        """Fit the model on the rows where ``in_training`` is true, then score the full text of every document.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Each input row
        produces one output row with ``doc_id``, ``in_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram model), ``score`` (log10
        probability under this model) and ``perplexity``. Results depend on the seed but not on partitioning.

        Null or empty text yields only the end-of-text token. Rows where the condition is null are held out. Rows
        with null or duplicate ids are all counted and scored. With no training rows, every token maps to the unknown
        word and all scores are 0. Other columns are ignored, and empty input returns no rows.
        """
        texts = repartition_if_few_files(
            select_id_and_text(
                documents, coalesce(in_training, lit(False)).alias("in_training")
            ),
            "doc_id",
        )
        with interim_tables(documents.sparkSession) as store:
            blocks = store(
                texts.mapInArrow(
                    partial(_make_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
                )
            )
            num_owners = blocks.count()
            requests = blocks.mapInArrow(
                partial(_request_pair_counts, owners=num_owners), MESSAGE_SCHEMA
            )
            pair_counts = store(
                process_requests(requests, _PAIR_REQUEST_DTYPE, _aggregate_pair_counts)
            )
            states = map_blocks_with_replies(
                blocks, [pair_counts], _build_sampler_state, _BLOCK_SCHEMA
            )
            sweeps, parents = zip(*self._sample(states, num_owners, store), strict=True)
            requests = map_blocks_with_replies(
                blocks,
                [pair_counts, sweeps[-1]],
                partial(_request_seating, owners=num_owners),
                MESSAGE_SCHEMA,
            )
            table_counts = store(
                process_requests(requests, _PAIR_REQUEST_DTYPE, _aggregate_pair_counts)
            )
            score_block = partial(self._for_tasks.score_block, parents=parents)
            return stored(
                map_blocks_with_replies(
                    blocks,
                    [pair_counts, table_counts, *sweeps],
                    score_block,
                    _SCORE_SCHEMA,
                )
            )


def _report_table_counts(
    block_id: int,
    state: Arrays,
    tables: np.ndarray,
    extra_tables: np.ndarray,
    owners: int,
) -> pa.Table:
    """Send the block's table counts to each word's owner.

    The per-bigram counts and their running sum over the samples (``extra_tables``) carry over to the next sweep.
    """
    base_columns = [
        state[name]
        for name in (
            "vocabulary",
            "occurrences",
            "lone_in_context",
            "lone_of_word",
            "on_menu",
        )
    ]
    requests = np.rec.fromarrays(base_columns, _WORD_REQUEST_DTYPE)
    active_words = np.flatnonzero(state["on_menu"])
    requests["context_tables"][active_words] += sum_by_group(
        state["context"], tables, len(active_words)
    )
    requests["parent_customers"][active_words] += sum_by_group(
        state["word"], tables, len(active_words)
    )
    return build_requests(
        block_id, requests, owners, tables=tables, further_tables=extra_tables
    )


def _initialize_seating(
    batches: Iterator[pa.RecordBatch], owners: int
) -> Iterator[pa.RecordBatch]:
    for block_id, body in each_row(batches, 1):
        state = deserialize_arrays(body)
        tables = np.ones_like(state["customers"])
        yield from _report_table_counts(
            block_id, state, tables, tables - 1, owners
        ).to_batches()
