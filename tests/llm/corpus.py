"""Builders for small test corpora. All text is synthetic, including junk and edge-case rows."""

import random
import re
from itertools import count

import numpy as np
from xxhash import xxh64_intdigest

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "bra ken dor st ulf hei ng sk ja th or vik".split(),
    "south": "la ci ón mi que rra ño so te ba ué lli".split(),
    "east": "мир да ко вы ст ра ни ель жа по".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two WORDS",
    "12 345 !!! ###",
    "e\u0301 é \u0301x ΟΔΟΣ İstanbul Straße\u00a0nbsp\u2003em\x1fus\x85nel \x00nul",
    "日本語のテキスト 🏠🏠 🏠",
    "it's a<|endoftext|>b <|ENDOFTEXT|> 'll ..'s Hello.*& x" + "y" * 300,
    "same line\nsame line\r\nsame line\n \n \n\n\na b c a b c a b",
]


def generate_text(rng, num_words, language="north"):
    """Generate random sentences totalling ``num_words`` words in a synthetic language."""
    syllables, sentences = SYLLABLES[language], []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def generate_edge_case_documents(num_regular=40, long_words=12_000):
    """Generate regular rows plus unusual and long texts, nulls, and duplicate texts, IDs and rows."""
    rng, ids = random.Random(1), count(-3)
    languages = [rng.choice(list(SYLLABLES)) for _ in range(num_regular)]
    texts = [
        (generate_text(rng, rng.randint(20, 300), lang), lang) for lang in languages
    ]
    texts += [(text, None) for text in EDGE_CASE_TEXTS] + [
        (generate_text(rng, long_words), "north")
    ]
    rows = [(next(ids), text, lang, "web") for text, lang in texts + texts[:3]]
    rows += [rows[5], rows[5], (rows[6][0], generate_text(rng, 90), "north", None)]
    rows += [
        (None, generate_text(rng, 80), "north", "web"),
        (None,) * 4,
        (2**62, "last", None, ""),
    ]
    rng.shuffle(rows)
    return rows


def documents(spark, rows, *conflicting_columns):
    """Build a three-partition DataFrame, with extra string columns to test name collisions."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in conflicting_columns)]
    )
    return frame(
        spark, [(*row, *conflicting_columns) for row in rows], schema
    ).repartition(3)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_shingle_hashes(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return [
        xxh64_intdigest(b" ".join(words[start : start + width]), 42) for start in starts
    ]


def reference_sketch(text):
    hashes = set(reference_shingle_hashes(text, 5))
    if len(sampled_hashes := [value for value in hashes if value < 2**61]) >= 16:
        return {"threshold": 2**61 - 1, "hashes": sorted(sampled_hashes)}
    return {
        "threshold": None,
        "hashes": sorted(value - (value >> 63 << 64) for value in hashes),
    }


def unpack_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()
