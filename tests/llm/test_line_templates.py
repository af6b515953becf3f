"""Line templates of long lines, and columns with the names that the join uses."""

import random

from burstwatch.llm.line_templates import drop_template_lines


def test_near_copies_of_a_very_long_line_go(spark):
    draw = random.Random(4)
    words = [f"w{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(1600)]
    rows = []
    for i in range(12):
        line = list(words)
        for at in draw.sample(range(3, 1600), 40):
            line[at] = "other" + chr(97 + i)
        rows.append((i, f"text of its own {'abcdefghijkl'[i]}\n" + " ".join(line)))
    got = drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(row.n_dropped == 1 and row.text == rows[row.doc_id][1].split("\n")[0] for row in got)


def test_templates_count_beside_many_more_frequent_passages(spark):
    def word(kind: str, *numbers: int) -> str:
        return kind + "".join(chr(97 + number) for number in numbers)

    # Twelve lines of one template; the end of each also stands in twenty lines that have nothing else in common.
    constant = [word("constant", at) for at in range(20)]
    lines = []
    for i in range(12):
        end = [word("end", i, at) for at in range(10)]
        lines.append([*constant, *end])
        lines += [[word("own", i, j, at) for at in range(20)] + end for j in range(20)]
    rows = [(k, " ".join(["it", "is", "said", *line])) for k, line in enumerate(lines)]
    found = {row.doc_id: row.n_dropped for row in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: int(k % 21 == 0) for k, _ in rows}


def test_columns_keep_their_values_whatever_their_names(spark):
    rows = [(i, f"own {chr(97 + i)}\nsent from device {i} at home", 42, "x", [i], i) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, k1 int, k2 string, dropped array<int>, own int")
    for row in drop_template_lines(docs).collect():
        assert row[:6] == (row.doc_id, f"own {chr(97 + row.doc_id)}", 42, "x", [row.doc_id], row.doc_id) and row.n_dropped == 1
