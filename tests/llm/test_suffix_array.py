import os
import random
import tracemalloc

import numpy as np
import pytest

from govlake.llm.substrings.anchors import AnchorSelector
from govlake.llm.substrings.suffix_array import build_suffix_array
from govlake.llm.substrings.tapes import Store, first_column, sort


def encode_symbols(texts):
    return np.array(
        [symbol for text in texts for symbol in [*(b + 1 for b in text), 0]], np.int32
    )


@pytest.mark.parametrize("memory_bytes", [2000, 1 << 24])
@pytest.mark.parametrize("seed", range(12))
def test_suffix_and_lcp_arrays_match_brute_force(tmp_path, seed, memory_bytes):
    rng = random.Random(seed)
    alphabet = b"\0a\xff"[: seed % 3 + 1]
    texts = [
        b"".join(
            bytes([rng.choice(alphabet)]) * rng.choice([1, 1, 2, 9])
            for _ in range(num_runs)
        )
        for num_runs in (0, 1, 12, 25, 40)
    ]
    texts += [texts[-1], texts[-2][3:]]
    blocks = np.array_split(encode_symbols(texts), 20)
    with Store(tmp_path.as_uri(), memory_bytes) as store:
        positions, lcp = np.concatenate(list(build_suffix_array(store, blocks))).T

    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    sorted_suffixes = [suffixes[position] for position in positions]
    assert sorted(positions) == list(range(len(suffixes)))
    assert sorted_suffixes == sorted(suffixes)
    assert list(lcp) == [
        0,
        *(
            len(os.path.commonprefix(p))
            for p in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]
    assert (store.spilled_bytes > 0) == (memory_bytes == 2000)
    assert not list(tmp_path.iterdir())


def test_peak_memory_is_well_below_spill_size(tmp_path):
    rng = np.random.default_rng(0)
    texts = (np.append(rng.integers(1, 3, 999), 0).astype(np.int32) for _ in range(60))
    tracemalloc.start()
    with Store(tmp_path.as_uri(), 1 << 20) as store:
        count = sum(len(rows) for rows in build_suffix_array(store, texts))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 60_000
    assert peak_bytes < 3 << 20 < store.spilled_bytes / 3


def test_external_sort_is_stable_with_a_hot_key(tmp_path):
    keys = np.random.default_rng(0).integers(-50, 50, 3000)
    keys[::3] = 7
    rows = np.column_stack([keys, np.arange(len(keys))])
    with Store(tmp_path.as_uri(), 1 << 14) as store:
        sorted_rows = np.concatenate(
            list(sort(store, np.array_split(rows, 100), first_column))
        )
    assert sorted_rows.tolist() == sorted(rows.tolist())


@pytest.mark.parametrize("choices", [1, 5, 16])
def test_each_window_has_one_anchor_determined_by_content(choices):
    rng = random.Random(choices)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (0, 15, 16, 40_000, 3, 900)]
    texts.append(b"ab" * 3000)
    anchors, seen = {}, []
    for text_index, start, stop, anchor, _ in zip(
        *AnchorSelector(16, choices).runs(texts)
    ):
        for offset in range(start, stop):
            assert (
                anchors.setdefault(texts[text_index][offset : offset + 16], anchor)
                == anchor
            )
            seen.append((text_index, offset))
    assert seen == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 15)
    ]
