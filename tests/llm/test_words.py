import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from lendgauge.llm.tasks import iter_chunk_slices
from lendgauge.llm.words import Words


@settings(deadline=None)
@given(
    st.lists(st.text("aAb1 ,.\x00éİ中😀\u0301", max_size=30), min_size=1, max_size=6)
)
def test_tokenizes_alphanumeric_runs_and_hashes_without_collisions(texts):
    def tokenize(text):
        groups = groupby(
            text, lambda character: unicodedata.category(character)[0] in "LMN"
        )
        return ["".join(chars) for is_word, chars in groups if is_word]

    expected = [tokenize(text) for text in pc.utf8_lower(pa.array(texts)).to_pylist()]
    words = Words.of(pa.array(texts))
    assert words.lengths.tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert hashes == [Words.of(pa.array([word])).hashes()[0] for word in flat_words]
    assert len(set(hashes)) == len(set(flat_words))


def test_chunks_cover_every_text_once_with_bounded_size():
    sizes = np.array([0, 30, 500, 10, 0, 60, 60, 60, 5])
    chunks = list(
        iter_chunk_slices(pa.array(["x" * size for size in sizes]), chunk_bytes=100)
    )
    assert [i for chunk in chunks for i in range(len(sizes))[chunk]] == list(
        range(len(sizes))
    )
    assert all(sizes[chunk][1:].sum() <= 100 for chunk in chunks)
