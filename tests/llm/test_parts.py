"""Numpy and driver-side parts of the corpus operators."""

import random

import numpy as np

from shoplens.llm.bitplanes import block_links, pairs_within
from shoplens.llm.decontamination import winnow
from shoplens.llm.packing import piece_lengths
from shoplens.llm.personal_data import tagged_spans, train_personal_data_tagger
from shoplens.llm.sharding import assign_blocks, cheapest_transfers


def _near(count, seed=1):
    """Random fingerprints, some of them a few bits from another one."""
    pick = random.Random(seed)
    values = [pick.getrandbits(64) for _ in range(count)]
    return np.array([v if i % 3 else values[i - 1] ^ sum(1 << pick.randrange(64) for _ in range(pick.randint(0, 6)))
                     for i, v in enumerate(values)], dtype="<u8")


def test_bit_sliced_distances_equal_counted_ones():
    a, b = _near(300), _near(300, 1) ^ np.uint64(0b1011)
    for radius in range(8):
        expected = [(int(x) ^ int(y)).bit_count() <= radius for x, y in zip(a, b)]
        assert pairs_within(a, b, radius).tolist() == expected


def _groups(values, links):
    root = {int(v): int(v) for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        low, high = sorted((top(int(a)), top(int(b))))
        root[high] = low
    return {v: top(v) for v in root}


def test_block_links_connect_all_near_pairs_with_few_links():
    values = np.unique(np.concatenate([_near(200), np.uint64(12345) ^ (np.uint64(1) << np.arange(60, dtype="<u8"))]))
    pairs = [(a, b) for a in values for b in values if (int(a) ^ int(b)).bit_count() <= 4]
    links = block_links(values[:150], values[150:], 4)
    both = np.concatenate([links, block_links(values[:150], values[:150], 4), block_links(values[150:], values[150:], 4)])
    assert _groups(values, both) == _groups(values, pairs)
    assert len(links) < len(values)


def test_winnowing_picks_one_hash_of_every_window():
    grams = np.array([5, 3, 3, 9, 1, 7, 8, 9, 9], dtype="<u8")
    assert winnow(grams, 3).tolist() == [2, 4, 5, 6]
    assert winnow(grams[:2], 3).tolist() == []


def test_pieces_are_powers_of_two():
    assert piece_lengths(4107, 2048) == [2048, 2048, 8, 2, 1]
    assert piece_lengths(1, 2048) == [1]


def test_transfers_move_no_more_than_the_surplus():
    moves = cheapest_transfers([100, 0, 20, 40], [40, 40, 40, 40])
    assert sum(m.size for m in moves) == 60 and {m.source for m in moves} == {0}
    # dearer ways are left alone where a cheaper one leads to the same result
    costs = [[0, 0, 1, 9], [0, 0, 9, 1], [1, 9, 0, 0], [9, 1, 0, 0]]
    assert {(m.source, m.target) for m in cheapest_transfers([9, 9, 0, 0], [0, 0, 9, 9], costs)} == {(0, 2), (1, 3)}


def test_blocks_even_out():
    pick = random.Random(3)
    blocks = [(s, b, pick.randint(1, 500)) for s in (0, 1, 5) for b in range(200)]
    total = sum(b[2] for b in blocks)
    moved = assign_blocks(blocks, [total // 8 + (i < total % 8) for i in range(8)])
    sizes = [0] * 8
    for shard, block, size in blocks:
        sizes[moved.get((shard, block), shard)] += size
    assert max(sizes) - min(sizes) < 20


def test_tagger_finds_held_out_forms_and_leaves_look_alikes():
    tagger = train_personal_data_tagger()
    # invented numbers: fictional phone exchange and a card number for tests
    found = tagged_spans(["please ring (718) 555-0137 tonight", "ref 8812 4111111111111111 ok", "order 88120044 of 2023",
                          "section 3.2.1 on page 14"], tagger)
    assert found == [[("phone", 12, 26)], [("card", 9, 25)], [], []]
