"""Random splits of labelled examples with exact sizes, without sorting or shuffling the examples.

Each example's draw is a seeded 64-bit hash of its identity columns, and a label's examples are
dealt out in the order of their draws. The draw at which one subset ends is found by counting:
each pass counts ten more leading bits, only among the draws that can still be the cut. At any size
only the first two passes read all examples. The subset is then a comparison with constants, so it
is the same after any retry, in any row order and with any partitioning.

Examples that share an identity share a draw and stay together, which makes sizes inexact by less
than one such group.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindrift.operators.labels import LABELS
from spindrift.storage.scratch import checkpointed

SEED = 42
TEST_FRACTION = 0.2
TRAIN, TEST, UNUSED = "train", "test", "unused"

BITS_PER_PASS = 10
# Once no more draws than this can be the cut, they are counted one by one.
MAX_SINGLE_DRAWS = 2**BITS_PER_PASS

LabelCounts = Mapping[str, int]


@dataclass(frozen=True)
class Split:
    """Examples with a subset column, the columns that identify one, and the sizes per label."""

    examples: DataFrame
    identity: Sequence[str]
    sizes: Mapping[str, LabelCounts]

    def rows(self, subset: str) -> DataFrame:
        """The examples of one subset."""
        return self.examples.filter(F.col("subset") == subset)

    def size(self, subset: str) -> int:
        """The number of examples in one subset, known without counting."""
        return sum(self.sizes[subset].values())


def split_train_test(
    examples: DataFrame,
    identity: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Split:
    """Draw the rounded test_share of each label for test; the rest is train."""

    def quotas(counts: LabelCounts) -> dict[str, LabelCounts]:
        test = _scale_counts(counts, test_share)
        return {TEST: test, TRAIN: _subtract_counts(counts, test)}

    return split_by_quotas(examples, identity, quotas, seed)


def split_train_test_balanced(
    examples: DataFrame,
    identity: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Split:
    """Like hold_out, with train undersampled to equal classes; the surplus is unused."""

    def quotas(counts: LabelCounts) -> dict[str, LabelCounts]:
        test = _scale_counts(counts, test_share)
        rest = _subtract_counts(counts, test)
        train = dict.fromkeys(LABELS, min(rest.values()))
        return {TEST: test, TRAIN: train, UNUSED: _subtract_counts(rest, train)}

    return split_by_quotas(examples, identity, quotas, seed)


def undersample(
    examples: DataFrame, identity: Sequence[str], seed: int = SEED
) -> Split:
    """Undersample all examples to equal classes, as train."""
    return split_train_test_balanced(examples, identity, 0.0, seed)


def assign_folds(
    examples: DataFrame, identity: Sequence[str], folds: int, seed: int = SEED
) -> Split:
    """Deal each label evenly into the subsets fold1, fold2 and so on."""

    def quotas(counts: LabelCounts) -> dict[str, LabelCounts]:
        return {
            f"fold{fold + 1}": {
                label: (count + fold) // folds for label, count in counts.items()
            }
            for fold in range(folds)
        }

    return split_by_quotas(examples, identity, quotas, seed)


def split_by_quotas(
    examples: DataFrame,
    identity: Sequence[str],
    quotas: Callable[[LabelCounts], Mapping[str, LabelCounts]],
    seed: int = SEED,
) -> Split:
    """Deal the examples at random into the subsets into which quotas divides the label counts."""
    draw = F.xxhash64(F.lit(seed), *identity)
    finder = _CutoffFinder(examples.select("label", draw.alias("draw")))
    wanted = quotas(finder.totals)
    ends = {
        label: list(accumulate(size[label] for size in wanted.values()))
        for label in LABELS
    }
    cuts = finder.find({(label, end) for label in LABELS for end in ends[label]})

    choices = []
    sizes = {subset: {} for subset in wanted}
    for label in LABELS:
        dealt = 0
        for subset, end in zip(wanted, ends[label]):
            cut = cuts.get((label, end))
            before_cut = F.lit(True) if cut is None else draw < cut.prefix
            choices.append(F.when((F.col("label") == label) & before_cut, subset))
            sizes[subset][label] = end - (cut.rank if cut else 0) - dealt
            dealt += sizes[subset][label]
    return Split(examples.withColumn("subset", F.coalesce(*choices)), identity, sizes)


def _scale_counts(counts: LabelCounts, share: float) -> LabelCounts:
    return {label: int(share * count + 0.5) for label, count in counts.items()}


def _subtract_counts(counts: LabelCounts, taken: LabelCounts) -> LabelCounts:
    return {label: count - taken[label] for label, count in counts.items()}


class _PrefixBucket(NamedTuple):
    """The draws with the same leading bits: their number, and the wanted one's rank among them."""

    prefix: int
    size: int
    rank: int


class _CutoffFinder:
    """Finds the draws at given ranks of each label by counting ever longer prefixes."""

    def __init__(self, draws: DataFrame):
        self._draws = draws
        self._shift = 64 - BITS_PER_PASS
        self._coarse = _count_prefixes(draws, self._shift)
        self.totals = {label: sum(self._coarse[label].values()) for label in LABELS}

    def find(self, ranks: set[tuple[str, int]]) -> dict[tuple[str, int], _PrefixBucket]:
        """The whole draw at each (label, zero-based rank); ranks past the last draw have none."""
        buckets = {
            (label, rank): _find_bucket_at_rank(self._coarse[label], rank)
            for label, rank in ranks
            if rank < self.totals[label]
        }
        candidates, shift = self._draws, self._shift
        while buckets and shift:
            few = all(bucket.size <= MAX_SINGLE_DRAWS for bucket in buckets.values())
            step = shift if few else min(shift, BITS_PER_PASS)
            candidates = candidates.filter(_in_buckets(buckets, shift))
            shift -= step
            if shift:
                candidates = checkpointed(candidates.hint("rebalance"))
            counts = _count_prefixes(candidates, shift)
            for (label, rank), bucket in buckets.items():
                finer = {
                    p: n for p, n in counts[label].items() if p >> step == bucket.prefix
                }
                buckets[label, rank] = _find_bucket_at_rank(finer, bucket.rank)
        return buckets


def _in_buckets(buckets: Mapping[tuple[str, int], _PrefixBucket], shift: int) -> Column:
    inside = F.lit(False)
    for (label, _), bucket in buckets.items():
        inside |= (F.shiftright("draw", shift) == bucket.prefix) & (
            F.col("label") == label
        )
    return inside


def _count_prefixes(draws: DataFrame, shift: int) -> Mapping[str, dict[int, int]]:
    """Per cut this fetches at most 2 ** BITS_PER_PASS counts, however many draws there are."""
    grouped = draws.groupBy("label", F.shiftright("draw", shift)).count()
    counts = defaultdict(dict)
    for label, prefix, count in grouped.filter(F.col("label").isin(*LABELS)).collect():
        counts[label][prefix] = count
    return counts


def _find_bucket_at_rank(counts: Mapping[int, int], rank: int) -> _PrefixBucket:
    for prefix, size in sorted(counts.items()):
        if rank < size:
            return _PrefixBucket(prefix, size, rank)
        rank -= size
    raise RuntimeError("the examples changed while they were being split")
