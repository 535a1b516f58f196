"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "  leading and trailing  ",
    "one trailing space ",
    "tabs\tand\r\nbreaks \n\n next",
    "no  break  em　 wide\u0085 next\x1c separator",
    "Ünï çödé ΟΔΟΣ İstanbul 漢字 かな 한글 🙂 👩‍👩‍👧 ไทย end",
    "é combining ́ alone",
    "it's we'll 're 12345 3.14 !!! ...",
    "nul\x00 byte\x7f delete \x7f \x01 \x7f ",
    "<|endoftext|> in <|endoftext|>the text <s> </s> <unk> <0x41>",
    "x" * 3000,
    "gap" + " " * 37 + "wide" + " " * 15 + "1",
]

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "doc_order doc_hash part shard slot start words lines count kept host score spans n_words "
    "n_removed removed_spans ids group node size component_id segment _salt a.b"
).split()


def documents(spark, texts):
    """Build a documents DataFrame from a list of texts (ids from 0), an id-to-text dict, or rows."""
    if isinstance(texts, dict):
        texts = list(texts.items())
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(docs):
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def make_random_text(seed, num_words):
    """Generate seeded random text whose words are very unlikely to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=6))
        for _ in range(num_words)
    )


def mark_repeated_windows(sequences, window_size):
    """Return a mask per sequence of the items covered by a previously seen window (brute force)."""
    seen, masks = set(), []
    for sequence in sequences:
        mask = [False] * len(sequence)
        for start in range(len(sequence) - window_size + 1):
            window = sequence[start : start + window_size]
            if window in seen:
                mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        masks.append(mask)
    return masks


def mask_to_spans(mask):
    boundaries = [
        index
        for index, pair in enumerate(zip([False, *mask], [*mask, False]))
        if pair[0] != pair[1]
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def make_repetitive_texts():
    """Generate texts with duplicates, shared passages, overlaps, periodic text and a common phrase."""
    passage = make_random_text("passage", 60)
    phrase = make_random_text("phrase", 12)
    return [
        *EDGE_CASE_TEXTS,
        *[make_random_text("copied", 80)] * 30,
        *(
            f"{make_random_text(n, n)} {passage}\n{make_random_text(-n, 25)}"
            for n in range(1, 25)
        ),
        *(
            f"{make_random_text(100 + n, 30)} {phrase} {make_random_text(200 + n % 20, 30)}"
            for n in range(40)
        ),
        f"{make_random_text('self', 30)} {make_random_text('gap', 5)} {make_random_text('self', 30)}",
        passage.replace(" ", " \t\n"),
        "ab" * 53,
        "tick tock " * 11,
        "z " * 500,
        make_random_text("first half", 15),
        make_random_text("second half", 15),
        f"{make_random_text('first half', 15)} {make_random_text('second half', 15)}",
        f"{make_random_text('long', 200_000)} {passage}",
    ]
