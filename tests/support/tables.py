"""Small test tables covering edge cases. All keys, texts and scores are synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

NUM_FEATURES = 1 << 18
STOP_WORDS = ("the", "Of", "isn't", "t", "a")

_STRING = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_VECTOR_TYPE = pa.struct(
    {"size": _INT, "indices": pa.list_(_INT), "values": pa.list_(_DOUBLE)}
)
_EXAMPLE_COLUMNS = {"example_id": _LONG, "features": _VECTOR_TYPE, "label": _INT}
COLUMNS = {
    "search_queries": {"qid": _STRING, "query": _STRING},
    "passages": {"docid": _STRING, "passage": _STRING},
    "qrels": {"qid": _STRING, "unused": _STRING, "docid": _STRING, "relevance": _INT},
    "tsv_lines": {"line_id": _LONG, "file_name": _STRING, "line": _STRING},
    "labelled_pairs": {
        **dict.fromkeys(["qid", "docid", "query", "passage", "text"], _STRING),
        "label": _INT,
    },
    "train_features": _EXAMPLE_COLUMNS,
    "test_features": _EXAMPLE_COLUMNS,
    "scored_pairs": {
        **dict.fromkeys(["qid", "docid", "model"], _STRING),
        "label": _INT,
        "raw_0": _DOUBLE,
        "raw_1": _DOUBLE,
        "prediction": _INT,
        "scored_at": pa.timestamp("us", "UTC"),
    },
    "stop_words": {"word": _STRING},
}

# Synthetic edge-case texts; the second-to-last is intentional mojibake.
EDGE_CASE_TEXTS = (
    None,
    "",
    "   ",
    "?! ...",
    "The OF the",
    " [SEP] ",
    "Über große Füße isn't x_y 3.5",
    "café café 日本語 a b 😀 Kelvin",
    '"unclosed quote \\',
    "Ã¼ber â€” �",
    "long cat " * 2_000 + "tail",
)

_random = random.Random(7)


def _generate_text(count, topic):
    vocabulary = (
        [f"{topic}{n}" for n in range(8)]
        + [f"word{n}" for n in range(25)]
        + ["the", "of"]
    )
    return " ".join(_random.choices(vocabulary, k=count))


def _generate_text_rows(count, num_words):
    return [
        *(
            (str(key), _generate_text(num_words, f"topic{key % 5}x"))
            for key in range(count)
        ),
        *((str(count + n), text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, "no key"), ("017", "leading zero"), ("17 ", "padded key")],
        *[("2", "a"), ("2", "B"), ("2", None), ("3", "￮"), ("3", "😀"), ("3", "😀")],
    ]


def _generate_qrels():
    grades = [-1, 0, 0, 1, 2, None]
    random_rows = [
        (
            str(_random.randrange(75)),
            "0",
            str(_random.randrange(55)),
            _random.choice(grades),
        )
        for _ in range(300)
    ]
    return [
        *random_rows,
        *(("7", "Q0", str(docid), 1) for docid in range(45)),
        *((str(qid), None, "9", qid % 2) for qid in range(70)),
        *[("5", "0", "6", 1)] * 200,
        *[("017", "0", "17 ", grade) for grade in (0, None, 1)],
        *[
            (None, "0", "1", 1),
            ("1", "0", None, 1),
            (None, None, None, None),
            ("60", "0", "40", 3),
        ],
    ]


def _build_tsv_files(queries, qrels, passages):
    def to_tsv_lines(rows):
        return [
            "\t".join("" if value is None else str(value) for value in row)
            for row in rows
        ]

    malformed_lines = [
        "",
        " \t ",
        "90",
        "91\t",
        "\tno key",
        "92\ttext\tsurplus",
        "93 space for a tab",
    ]
    grades = [
        "yes",
        "1.0",
        " 1",
        "+1",
        "01",
        "-0",
        "99999999999",
        "١",
        "",
        "1\tsurplus",
    ]
    edge_case_qrels = [f"11\t0\t{docid}\t{grade}" for docid, grade in enumerate(grades)]
    return {
        "queries.train.tsv": to_tsv_lines(queries) + malformed_lines,
        "qrels.train.tsv": to_tsv_lines(qrels) + malformed_lines + edge_case_qrels,
        "collection.tsv": to_tsv_lines(passages) + malformed_lines,
    }


def _generate_labelled_pairs():
    rows = []
    for n in range(400):
        label = _random.randrange(2)
        query = _generate_text(3, "ask")
        passage = _generate_text(12, ("dull", "apt")[label])
        qid = "1" if n % 3 == 0 else str(n // 2)
        observed_label = None if n % 20 == 0 else label
        rows.append(
            (qid, str(n), query, passage, f"{query} [SEP] {passage}", observed_label)
        )
    for n, text in enumerate([*EDGE_CASE_TEXTS, "\t padded \n", "\t\n"]):
        rows += [
            (f"0{n}", f"odd {label}", text, text, text, label)
            for label in (0, 1, 2, None)
        ]
    for label in (0, 1, None):
        rare_term_text = f"word1 only_in_{label} only_in_{label} in_two_labelled"
        rows.append(("rare", str(label), None, rare_term_text, rare_term_text, label))
    return rows


def make_example(example_id, entries, label, size=NUM_FEATURES):
    """Build a feature table row from an {index: value} mapping."""
    indices = sorted(entries)
    values = [float(entries[index]) for index in indices]
    return example_id, {"size": size, "indices": indices, "values": values}, label


def _generate_examples(count, edge_case_vectors):
    rows = []
    for n in range(count):
        features = _random.sample(range(40), 8)
        entries = {feature * 6_000: _random.uniform(1, 3) for feature in features}
        signal = sum(feature < 3 for feature in features) - sum(
            f >= 37 for f in features
        )
        rows.append(make_example(n, entries, int(signal + _random.gauss(0, 0.5) > 0)))
    return rows + [
        make_example(-1 - n, entries, n % 2)
        for n, entries in enumerate(edge_case_vectors)
    ]


def _generate_scored_pairs():
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = []
    for n in range(300):
        pair = (
            "7" if n % 3 == 0 else str(_random.randrange(75)),
            str(_random.randrange(55)),
        )
        label, scored_at = _random.randrange(2), start + timedelta(
            minutes=_random.randrange(4_000)
        )
        score = _random.gauss(label - 0.5, 1)
        rows += [
            (*pair, "linear", label, -score, score, int(score > 0), scored_at),
            (
                *pair,
                'tied, "coarse"',
                label,
                -20.0 - n % 7,
                round(score) - 20.0 - n % 7,
                0,
                scored_at,
            ),
        ]
    edge_case_scores = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -0.0,
        1e12,
        1e-300,
    ]
    rows += [
        ("1", "40", "linear", 0, 0.5, score, 1, start) for score in edge_case_scores
    ]
    rows += [("2", "2", "linear", 1, score, 0.5, 0, None) for score in edge_case_scores]
    rows += [("3", "3", "linear", label, 0.0, 1.0, 1, start) for label in (None, 2, -1)]
    rows += [
        ("3", "3", "linear", 1, 0.0, 1.0, prediction, start) for prediction in (None, 2)
    ]
    before_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc)
    rows += [("4", "4", "one label", 1, 0.0, 1.0, 1, before_epoch)] * 2
    return rows + [("4", "4", "unlabelled", None, 0.0, 1.0, 1, start)]


_RAW_ROWS = {
    "search_queries": _generate_text_rows(60, 4),
    "qrels": _generate_qrels(),
    "passages": _generate_text_rows(40, 15),
}
FILES = _build_tsv_files(*_RAW_ROWS.values())
_LINES = [(name, line) for name, lines in FILES.items() for line in lines] + [
    ("notes.txt", "a\tb")
]
ROWS = {
    **_RAW_ROWS,
    "tsv_lines": [(line_id, *line) for line_id, line in enumerate(_LINES)],
    "labelled_pairs": _generate_labelled_pairs(),
    "train_features": _generate_examples(
        1_200, [{}, {}, {5: 0}, {NUM_FEATURES - 1: 2, 0: 0}, {NUM_FEATURES - 1: 2}]
    ),
    "test_features": _generate_examples(
        400, [{}, {77: 3}, {5: 1}, dict.fromkeys(range(3_000), 9)]
    ),
    "scored_pairs": _generate_scored_pairs(),
    "stop_words": [(word,) for word in STOP_WORDS],
}

# Keyed by (qid, docid): the texts to vectorise, and the (text, label) pairs valid for training.
_LABELLED_PAIRS = {
    row[:2]: row[4:] for row in ROWS["labelled_pairs"] if None not in row[4:]
}
LABELLED_TEXTS = {key: text for key, (text, _) in _LABELLED_PAIRS.items()}
TRAINABLE_PAIRS = {
    key: (text, label)
    for key, (text, label) in _LABELLED_PAIRS.items()
    if label in (0, 1)
}


def write_file(path, table, rows):
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table])), path)
    return str(path)


def write_folder(output_dir, rows_by_table):
    """Write a data directory with one Parquet file per table."""
    for table, rows in rows_by_table.items():
        write_file(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def write_shuffled_folder(output_dir, rows_by_table, num_files=3):
    """Write each table as a directory of Parquet part files, with rows in random order."""
    for table, rows in rows_by_table.items():
        shuffled = random.Random(1).sample(rows, len(rows))
        for part in range(num_files):
            write_file(
                output_dir / f"{table}.parquet/{part}.parquet",
                table,
                shuffled[part::num_files],
            )
    return str(output_dir)


def write_delivery(output_dir, lines_by_file):
    """Write raw text files from a mapping of file names to lines."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_file.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)
