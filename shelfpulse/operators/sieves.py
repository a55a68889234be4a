"""Finds the pairs of a tile that could agree closely, at a fraction of the cost of a full count.

A text that has to recur in another is looked up by its rarest pieces or tokens, so it never meets
the texts that lack them all. Only texts of nearly equal length all meet, 64 to a machine word, and
only by the rarest characters of the shorter one.

Each sieve tests a condition that the agreement implies, so it loses no pair. Hash collisions only
let more pairs through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, wraps
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from shelfpulse.functions.similarity import (
    AS_WRITTEN,
    SCORE_EPSILON,
    Part,
    Scorer,
    Texts,
    Whole,
    Window,
    length_ratio,
)
from shelfpulse.functions.subsequence import code_points, enumerate_runs, chunk_by_size
from shelfpulse.operators.gram_index import (
    WORDS_PER_STEP,
    add_bits,
    at_least_mask,
    to_bit_planes,
)

# The characters of a piece: a text takes the most at which it has enough pieces.
SEGMENT_LENGTHS = (5, 3, 1)
# How far a piece may be shifted in search of a rarer one. This never changes a result.
LEEWAY = 200
# The numbers of hashes for bigrams and trigrams.
BIGRAM_BUCKETS = 512
TRIGRAM_BUCKETS = 256
# The first characters of a text, which are compared in place wherever one of its pieces is found.
PREFIX_LENGTH = 512
# Characters fall into classes, and so many repeats of each are told apart.
CLASSES, REPEATS = 32, 16
# Pairs tested at a time, which then fit a core's cache.
PAIRS_PER_TEST = 8_000

# Counts that differ by one get codes that differ in one bit.
_COUNT_CODES = np.array([0, 1, 3, 7, 15, 14, 12, 8], np.uint8)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE, _UNUSABLE = ord(" "), 1 << 32

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class Postings(NamedTuple):
    """An inverted index: key ``k`` has the ``entries[starts[k]:starts[k + 1]]``."""

    starts: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, entries: np.ndarray, key_count: int) -> Postings:
        keys = keys.astype(np.int64)
        starts = np.zeros(key_count + 1, np.int32)
        np.bincount(keys, minlength=key_count).cumsum(out=starts[1:])
        keys <<= 32
        keys |= entries
        keys.sort()
        return cls(starts, keys.astype(np.int32))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return self.starts[1:].take(keys) - self.starts.take(keys)

    def look_up(self, keys: np.ndarray) -> PairBatches:
        """Steps of the entries of all ``keys``, each after the place of its key among those."""
        counts = self.counts(keys)
        sought, steps = enumerate_runs(-(-counts // PAIRS_PER_TEST))
        starts = self.starts[keys[sought]] + steps * PAIRS_PER_TEST
        counts = (counts[sought] - steps * PAIRS_PER_TEST).clip(max=PAIRS_PER_TEST)
        ends = np.flatnonzero(np.diff(counts.cumsum() // PAIRS_PER_TEST)) + 1
        for step in np.split(np.arange(len(sought)), ends):
            runs, places = enumerate_runs(counts[step])
            yield sought[step][runs], self.entries.take(
                starts[step][runs] + places
            ).astype(int)


def _kept(method: Callable) -> Callable:
    """Keep a method's results for as long as its ``Side`` lives, and no longer."""

    @wraps(method)
    def keeping(side: Side, *arguments):
        if (key := (method.__name__, *arguments)) not in side.kept:
            side.kept[key] = method(side, *arguments)
        return side.kept[key]

    return keeping


class Side:
    """The texts of one side, with the summaries that sieves have asked for."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self.sizes = texts.sizes
        self.kept = {}

    @_kept
    def characters(self, form: str) -> tuple[np.ndarray, np.ndarray]:
        """The code points of all texts with a space around each, and where each text starts."""
        joined = " ".join(self.texts.forms[form][:])
        sizes = self.sizes[form]
        return code_points([f" {joined} "]), (sizes + 1).cumsum() - sizes

    @_kept
    def symbols(self, form: str) -> np.ndarray:
        """A byte for the bigram at each of the ``characters``, after ``HEAD`` bytes of padding."""
        hashes = _gram_hashes(self.characters(form)[0], 2, 256)
        return np.pad(hashes.astype(np.uint8), (PREFIX_LENGTH, 2 * PREFIX_LENGTH))

    @_kept
    def owners(self, form: str) -> np.ndarray:
        """The text that each of the ``characters`` belongs to."""
        spaced = self.sizes[form] + 1
        spaced[0] += 1
        return np.arange(len(spaced), dtype=np.int32).repeat(spaced)

    @_kept
    def codes(self, form: str) -> tuple[np.ndarray, ...]:
        """Text numbers by size, their sizes, their character counts, and those as two words."""
        sizes = self.sizes[form]
        characters = self.characters(AS_WRITTEN)[0][1:]
        spaced = sizes + 1
        if form != AS_WRITTEN:
            tokens = self.texts.tokens
            spaced = sizes + (sizes > 0)
            characters = characters[tokens.kept[form].repeat(tokens.weights)]
        order = np.argsort(sizes, kind="stable")
        cells = np.repeat(np.arange(len(sizes)) * CLASSES, spaced)
        cells += characters & CLASSES - 1
        counts = np.bincount(cells, minlength=CLASSES * len(sizes)).reshape(
            -1, CLASSES
        )[order]
        codes = _COUNT_CODES.take(counts.ravel() & 7)
        words = (codes[::2] << 4 | codes[1::2]).view(np.uint64)
        counts = counts.clip(max=REPEATS).astype(np.uint8)
        return order, sizes[order], counts, words[::2].copy(), words[1::2].copy()

    @_kept
    def lacking(self, form: str) -> tuple[np.ndarray, ...]:
        """All repeats of all characters, rarest first, with a bit for each text that lacks one.

        The bits go by size, and a last row has none.
        """
        counts = self.codes(form)[2].T
        counts = np.pad(counts, ((0, 0), (0, -counts.shape[1] % 64))).copy()
        planes = [
            np.packbits(counts <= repeat, 1, "little") for repeat in range(REPEATS)
        ]
        bits = np.concatenate(planes).view(np.uint64)
        order = np.argsort(np.bitwise_count(~bits).sum(axis=1))
        bits = np.pad(bits[order], ((0, 1), (0, 0))).view(np.int64)
        return order % CLASSES, (order // CLASSES).astype(np.uint8), bits

    @_kept
    def pieces(self, form: str, piece: int) -> Postings:
        """Places in ``characters`` by the hash of the ``piece`` characters that start there."""
        characters, _ = self.characters(form)
        classes = 1 << min(20, len(characters).bit_length() + 4)
        keys = _gram_hashes(characters, piece, classes)
        return Postings.of(keys, np.arange(len(keys), dtype=np.int32), classes)

    @_kept
    def token_holders(self, form: str) -> Postings:
        """The texts by the numbers of their tokens; the number after the last has none."""
        owners, numbers, _, kept, vocabulary = self.texts.tokens
        return Postings.of(numbers[kept[form]], owners[kept[form]], len(vocabulary) + 1)

    @cached_property
    def trigrams(self) -> np.ndarray:
        """By word and text, a bit for the hash of the trigram around each character of a token.

        These are the same in every form.
        """
        (characters, _), sizes = self.characters(AS_WRITTEN), self.sizes[AS_WRITTEN]
        cells = np.repeat(np.arange(len(sizes)) * TRIGRAM_BUCKETS, sizes + 1)[:-1]
        cells += _gram_hashes(characters, 3, TRIGRAM_BUCKETS)
        held = np.zeros(len(sizes) * TRIGRAM_BUCKETS, bool)
        held[cells[characters[1:-1] != _SPACE]] = True
        return np.packbits(held).view(np.uint64).reshape(len(sizes), -1).T.copy()

    @cached_property
    def bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Each text's bigram counts by hash, a byte each, and how many overflowed them."""
        sizes, (codes, _) = self.sizes[AS_WRITTEN] + 1, self.characters(AS_WRITTEN)
        cells = _group_indices(sizes) * BIGRAM_BUCKETS + _gram_hashes(
            codes, 2, BIGRAM_BUCKETS
        )
        counts = np.zeros((len(sizes), BIGRAM_BUCKETS), np.uint8)
        np.add.at(counts.ravel(), cells, np.uint8(1))
        return counts, sizes - counts.sum(axis=1, dtype=np.int32)


def shared_bigram_upper_bound(
    left: Side, right: Side, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """An upper limit of the bigrams that each pair shares."""
    (own, overflow), (other, other_overflow) = left.bigrams, right.bigrams
    shared = overflow[rows] + other_overflow[columns]
    for start in range(0, len(rows), 512):
        step = slice(start, start + 512)
        shared[step] += np.minimum(own[rows[step]], other[columns[step]]).sum(
            1, dtype=np.int32
        )
    return shared


def select_prefilter_part(
    left: Side, right: Side, part: Part, parts: tuple[Part, ...]
) -> Part:
    """The part whose ``close_pairs`` serve ``part``: another of ``parts`` if possible.

    Character counts do not depend on the order of tokens, unless sorting drops spare spaces.
    """
    same = all(
        (side.sizes[part.form] == side.sizes[AS_WRITTEN]).all()
        for side in (left, right)
    )
    plain = max(parts, key=lambda other: other.top)
    wholes = isinstance(part.measure, Whole) and isinstance(plain.measure, Whole)
    return (
        plain if same and wholes and plain == Part(plain.top, plain.measure) else part
    )


def find_candidate_pairs(
    left: Side, right: Side, part: Part, floor: Part
) -> PairBatches:
    """Steps of pairs, among them all that need ``part`` to reach the top of ``floor`` or more."""
    agreement = floor.top / part.top
    if isinstance(part.measure, Whole):
        sieve = _by_characters
    elif not isinstance(part.measure, Window):
        sieve = _by_tokens
    elif (agreement, part.stretch) == (1, floor.stretch):
        sieve = _by_parts_of_tokens
    else:
        sieve = _by_pieces
    # Each pair is sought from its shorter text.
    for inner, outer, way in ((left, right, 1), (right, left, -1)):
        found = sieve(
            inner, _eligible_inner_texts(inner, outer, part), outer, part, agreement
        )
        for rows, columns in coalesce_batches(found):
            pairs = np.sort(rows << 32 | columns)
            rows, columns = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)
            suits = _is_length_compatible(inner, outer, part, rows, columns)
            yield (rows[suits], columns[suits])[::way]


def _eligible_inner_texts(inner: Side, outer: Side, part: Part) -> np.ndarray:
    """The inner texts for which some outer text is long enough."""
    sizes = inner.sizes[part.form]
    return np.flatnonzero(
        (sizes > 0) & (_min_outer_lengths(sizes, part) <= outer.sizes[part.form].max())
    )


def _min_outer_lengths(sizes: np.ndarray, part: Part) -> np.ndarray:
    return (sizes * (part.stretch[0] if part.form == AS_WRITTEN else 1)).astype(int)


def _is_length_compatible(
    inner: Side, outer: Side, part: Part, rows, columns
) -> np.ndarray:
    stretch = length_ratio(
        inner.sizes[AS_WRITTEN][rows], outer.sizes[AS_WRITTEN][columns]
    )
    fits = inner.sizes[part.form][rows] <= outer.sizes[part.form][columns]
    return fits & (stretch >= part.stretch[0]) & (stretch <= part.stretch[1])


def _by_characters(
    inner: Side, members, outer: Side, part: Part, agreement: float
) -> PairBatches:
    """Character counts differ by no more than the characters outside a common subsequence."""
    rows, sizes, counts, low, high = inner.codes(part.form)
    columns, other_sizes, _, other_low, other_high = outer.codes(part.form)
    characters, repeats, lacking = outer.lacking(part.form)
    used = counts.max(axis=0)[characters] > repeats
    characters, repeats, lacking = (
        characters[used],
        repeats[used],
        lacking[np.append(used, True)],
    )

    def lacking_few(size: int) -> PairBatches:
        longest = int(size * (2 / agreement - 1) + SCORE_EPSILON)
        start, end = np.searchsorted(other_sizes, [size, longest + 1])
        if start == end:
            return
        first, last = np.searchsorted(sizes, [size, size + 1])
        near = other_sizes[start - start % 64 : end]
        too_many = (
            size
            + 1
            - np.ceil(agreement * (size + near) / 2 - SCORE_EPSILON).astype(int)
        )
        too_many = np.pad(
            too_many.clip(0, len(lacking)) * (near >= size), (0, -end % 64)
        )
        # The longer the other text, the fewer characters can be spared and need to be tested.
        tests = (2 * too_many.reshape(-1, 64).max(axis=1) + 5).clip(max=len(lacking))
        slots = _first_marked_columns(
            counts[first:last].take(characters, axis=1) > repeats, tests[0]
        )
        limits = to_bit_planes(
            too_many[None].astype(np.uint16), int(tests[0]).bit_length()
        )
        width = WORDS_PER_STEP // (last - first) + 8
        for word in range(0, len(tests), width):
            words = slice(word, min(word + width, len(tests)))
            bits = lacking[:, start // 64 :][:, words].copy()
            planes = add_bits(bits.take(slot, axis=0) for slot in slots[: tests[word]])
            planes += [0] * (len(limits) - len(planes))
            for row, column in _find_sparse_set_bits(
                ~at_least_mask(planes, (limit[:, words] for limit in limits))
            ):
                yield row + first, column + (start // 64 + word) * 64

    own_sizes = np.unique(inner.sizes[part.form][members])
    for row, column in coalesce_batches(
        pairs for size in own_sizes for pairs in lacking_few(size)
    ):
        distance = np.bitwise_count(low[row] ^ other_low[column])
        distance += np.bitwise_count(high[row] ^ other_high[column])
        close = (
            distance
            <= (1 - agreement) * (sizes[row] + other_sizes[column]) + SCORE_EPSILON
        )
        yield rows[row[close]], columns[column[close]]


def _by_pieces(
    inner: Side, members, outer: Side, part: Part, agreement: float
) -> PairBatches:
    """An edit spoils one piece at most, so one of any ``edits + 1`` disjoint pieces recurs.

    Around that piece, each bigram that no edit spoils recurs within ``edits`` places of its own.
    """
    form = part.form
    sizes = inner.sizes[part.form]
    other_sizes = outer.sizes[part.form]
    starts = inner.characters(form)[1]
    other_starts = outer.characters(form)[1]
    edits = (2 * (1 - agreement) * sizes + SCORE_EPSILON).astype(int)
    room = _min_outer_lengths(sizes, part)
    needed = np.minimum(edits + 1, sizes).clip(1)
    for rows, offsets, places in _lookup_rarest_segments(
        inner, members, outer, form, needed, sizes // needed
    ):
        columns = outer.owners(form).take(places).astype(int)
        near = np.flatnonzero(other_sizes.take(columns) >= room.take(rows))
        rows = rows[near]
        columns = columns[near]
        places = places[near] - offsets[near]
        size = sizes[rows]
        spare = edits[rows]
        before = places - other_starts[columns]
        # A window that no end cuts short gains a character for each that is dropped. Gaining one
        # spoils one gram fewer than dropping one.
        whole = np.minimum(before, other_sizes[columns] - size - before) > spare
        dropped = spare >> whole
        lacking = _count_missing_trigrams(inner, outer, rows, columns)
        near = np.flatnonzero(lacking <= dropped * (3 + 2 * whole) + 2)
        spoiled = _count_unmatched_symbols(
            inner.symbols(form),
            starts[rows[near]],
            outer.symbols(form),
            places[near],
            size[near] - 1,
            spare.max(initial=0),
        )
        near = near[spoiled <= dropped[near] * (2 + whole[near])]
        yield rows[near], columns[near]


def _by_parts_of_tokens(
    inner: Side, members, outer: Side, part: Part, agreement: float
) -> PairBatches:
    """If a text recurs whole, so does every piece of a token, in whatever form."""
    tokens = inner.texts.tokens
    size = len(inner.sizes[part.form])
    # Three tokens inside another text share the middle one, which earns the floor anyway.
    counts = np.bincount(tokens.owners[tokens.kept[part.form]], minlength=size)
    if not len(members := members[counts[members] < 3]):
        return
    texts = inner.texts.forms[part.form][members]
    needed = np.ones_like(members)
    longest = np.array([max(map(len, text.split(" "))) for text in texts])
    brief = Side(Texts(texts, Scorer(())))
    numbers = np.arange(len(texts))
    for rows, _, places in _lookup_rarest_segments(
        brief, numbers, outer, AS_WRITTEN, needed, longest, False
    ):
        rows = members[rows]
        columns = outer.owners(AS_WRITTEN).take(places).astype(int)
        close = _count_missing_trigrams(inner, outer, rows, columns) <= 2
        yield rows[close], columns[close]


def _by_tokens(
    inner: Side, members, outer: Side, part: Part, agreement: float
) -> PairBatches:
    """Of any tokens that are too long to be missing together, one is shared."""
    form, sizes = part.form, inner.sizes[part.form]
    tokens = inner.texts.tokens
    known = outer.texts.tokens.vocabulary
    spare = (sizes * (1 - agreement / (2 - agreement)) + SCORE_EPSILON).astype(int)
    chosen = np.flatnonzero(tokens.kept[form] & np.isin(tokens.owners, members))
    keys = pc.index_in(tokens.vocabulary, known).fill_null(len(known)).to_numpy()
    owners = tokens.owners[chosen]
    keys = keys[tokens.numbers[chosen]]
    holders = outer.token_holders(form)
    rarest_first = np.argsort(owners << 32 | holders.counts(keys), kind="stable")
    keys = keys[rarest_first]
    weights = tokens.weights[chosen[rarest_first]]
    before = weights.cumsum() - weights
    before -= np.maximum.accumulate(before * (np.diff(owners, prepend=-1) != 0))
    sought = np.flatnonzero(before <= spare[owners])
    for numbers, columns in holders.look_up(keys[sought]):
        rows = owners[sought[numbers]]
        close = _count_missing_trigrams(inner, outer, rows, columns) <= spare[rows]
        yield rows[close], columns[close]


def _lookup_rarest_segments(
    inner: Side, members, outer: Side, form: str, needed, room, spaces: bool = True
) -> Iterator[tuple[np.ndarray, ...]]:
    """Look up each member's rarest ``needed`` pieces, none of them longer than its ``room``.

    Yields steps of members, offsets of pieces in them, and places among the outer characters.
    """
    (characters, starts), sizes = inner.characters(form), inner.sizes[form]
    for piece in SEGMENT_LENGTHS:
        group = members[room[members] >= piece]
        members = members[room[members] < piece]
        for chunk in chunk_by_size(
            needed[group], sizes[group], sizes[group], 8 * PAIRS_PER_TEST
        ):
            texts = group[chunk]
            postings = outer.pieces(form, piece)
            count = needed[texts[0]]
            places = np.arange(min(sizes[texts[-1]], count * piece + LEEWAY))[:, None]
            grid = characters.take(starts[texts] + places, mode="clip")
            keys = _gram_hashes(grid, piece, len(postings.starts) - 1)
            costs = postings.counts(keys).astype(np.int64)
            costs[places[piece - 1 :] >= sizes[texts]] = _UNUSABLE
            for place in range(0 if spaces else piece):
                costs[grid[place : place + len(keys)] == _SPACE] = _UNUSABLE
            offsets = _select_min_cost_segments(costs, count, piece).T.copy()
            keys = np.take_along_axis(keys.T, offsets, axis=1).ravel()
            texts = texts.repeat(count)
            for numbers, found in postings.look_up(keys):
                yield texts[numbers], offsets.take(numbers), found


def _select_min_cost_segments(costs: np.ndarray, count: int, piece: int) -> np.ndarray:
    """From costs by place and text, the places of the ``count`` disjoint pieces that cost least."""
    shifts = np.arange(len(costs) - (count - 1) * piece)[:, None]
    texts = np.arange(costs.shape[1])
    # The lowest byte of a total says by how much its last piece is shifted.
    totals, choices = 0, []
    for number in range(count):
        totals = totals + (costs[number * piece :][: len(shifts)] << 8 | shifts)
        np.minimum.accumulate(totals, out=totals)
        choices.append(totals.astype(np.uint8))
        totals &= ~255
    places = np.empty((count, len(texts)), int)
    shift = len(shifts) - 1
    for number in reversed(range(count)):
        places[number] = shift = choices[number][shift, texts]
    return places + piece * np.arange(count)[:, None]


def _count_unmatched_symbols(
    symbols, starts, other_symbols, other_starts, sizes, shift: int
) -> np.ndarray:
    """Per pair, how many of the first symbols recur nowhere within ``shift`` of their place."""
    if 6 * shift > PREFIX_LENGTH:
        return np.zeros(len(starts), int)
    head = min(PREFIX_LENGTH, sizes.max(initial=1))
    width = -(-(head + 2 * shift) // 8) * 8
    own = _extract_windows(symbols, starts + PREFIX_LENGTH, width)
    other = _extract_windows(
        other_symbols, (other_starts + PREFIX_LENGTH - shift).clip(0), width
    )
    unmatched = (
        np.arange(width, dtype=np.int16)
        < sizes.clip(max=head).astype(np.int16)[:, None]
    )
    cells = unmatched.ravel()[: max(0, len(own) - 2 * shift)]
    for step in range(2 * shift + 1):
        cells &= own[: len(cells)] != other[step : step + len(cells)]
    return np.bitwise_count(unmatched.view(np.uint64)).sum(axis=1, dtype=np.int16)


def _extract_windows(symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` symbols from each start, end to end."""
    every = np.ndarray(len(symbols) - width + 1, f"V{width}", symbols, strides=(1,))
    return every[starts].view(np.uint8)


def _count_missing_trigrams(inner: Side, outer: Side, rows, columns) -> np.ndarray:
    """A lower limit of the trigrams of each pair's inner text that the outer one lacks."""
    lacking = np.zeros(len(rows), np.int16)
    for own, other in zip(inner.trigrams, outer.trigrams):
        lacking += np.bitwise_count(own.take(rows) & ~other.take(columns))
    return lacking


def _first_marked_columns(marked: np.ndarray, count: int) -> np.ndarray:
    """By rank and row, the first ``count`` marked columns, padded with the one after the last."""
    height, width = marked.shape
    cells = np.append(np.flatnonzero(marked), marked.size)
    origins = np.arange(height) * width
    ranks = np.searchsorted(cells, origins) + np.arange(count)[:, None]
    return (cells.take(ranks, mode="clip") - origins).clip(max=width)


def _find_sparse_set_bits(plane: np.ndarray) -> PairBatches:
    """The rows and columns of the set bits, for a plane whose words hardly have any."""
    cells = np.flatnonzero(plane != 0)
    words = plane.take(cells).view(np.uint64)
    while len(cells):
        rows, places = np.divmod(cells, plane.shape[1])
        yield rows, places * 64 + np.bitwise_count(~words & words - 1)
        words &= words - 1
        cells = cells[words != 0]
        words = words[words != 0]


def coalesce_batches(found: PairBatches, enough: int = PAIRS_PER_TEST) -> PairBatches:
    """Join small steps of pairs into ones that have ``enough``."""
    held, size = [], 0
    for pairs in found:
        held.append(pairs)
        if (size := size + len(pairs[0])) >= enough:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def _gram_hashes(codes: np.ndarray, size: int, classes: int) -> np.ndarray:
    """A number under ``classes``, a power of two, for each run of ``size`` code points."""
    hashes = codes[: max(0, len(codes) - size + 1)] * _HASH_MULTIPLIER
    for place in range(1, size):
        hashes += codes[place : place + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    hashes >>= 33 - classes.bit_length()
    return hashes


def _group_indices(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts)), counts)
