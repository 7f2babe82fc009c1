"""The piece-wise tokenizer against the tokenizers library."""

from __future__ import annotations

import os

import pyarrow as pa
from tokenizers import Tokenizer

from vitrine.llm.tokens import MAX_PIECES, TokenizerFile

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_text_of_more_words_than_a_worker_remembers():
    encoder = TokenizerFile(PATH).encoder()
    long = " ".join(map(str, range(MAX_PIECES + 100_000)))
    texts = ["a few words", long, "a few others", None, "a few words"]
    ids, first = encoder(pa.array(texts))
    ends = [(0, 1), (2, 5)]
    assert first[2] - first[1] > MAX_PIECES
    library = Tokenizer.from_file(PATH)
    for start, stop in ends:
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts[start:stop]]
        assert [ids[first[i] : first[i + 1]].tolist() for i in range(start, stop)] == expected
    # The long text, in parts that the library takes at once.
    half = long.index(" 600000 ")
    expected = [x.ids for x in library.encode_batch([long[:half], long[half:]], add_special_tokens=False)]
    assert ids[first[1] : first[2]].tolist() == expected[0] + expected[1]
    assert encoder(pa.array(["a few words"]))[0].tolist() == ids[: first[1]].tolist()
