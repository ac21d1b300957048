"""Small corpora made up for the tests, with awkward rows."""

import random

WORDS = [a + b for a in ("ba", "co", "du", "fi", "ga", "ho", "ju", "ki", "lo", "mu") for b in ("ran", "tel", "vin", "sor", "pak", "dim")]
DOCS = "doc_id long, text string, lang string, place long, label double"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


def documents(spark, texts: dict | list):
    """Rows of (doc_id, text), beside columns whose names the operators use themselves."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, text, None, 5, None) for i, text in rows], DOCS)


def awkward() -> list:
    """Nulls, blanks, a very long text, exact and near copies, a shared passage and repeated rows."""
    passage, base = prose(1, 70), prose(2, 120)
    near = base.replace(base.split()[60], "xyzzy", 1)
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "One"), (6, base), (7, base), (8, near), (9, near.upper()),
        (10, prose(3, 40) + " " + passage + "\n" + prose(4, 30)), (11, passage + " " + prose(5, 20)), (12, passage),
        (13, prose(6, 20000)), (14, "same " * 300), (15, "same " * 280), (16, "zwölf " + passage + " ñandú"),
        (17, prose(7, 60)), (17, prose(7, 60)), (None, passage), (None, prose(8, 55)),
    ]


def family() -> list:
    """Many copies of one text, changed a little or much; some of the much changed ones are copies of each other."""
    draw, base = random.Random(9), prose(40, 150).split()

    def changed(text: list, changes: int) -> list:
        text = list(text)
        for i in draw.sample(range(len(text)), changes):
            text[i] = draw.choice(["", "xyzzy", text[i] + text[i - 1]])
        return text

    texts = [changed(base, draw.choice([0, 2, 4, 6, 9, 12, 15, 18])) for _ in range(70)]
    texts += [changed(draw.choice(texts), draw.choice([3, 5, 7])) for _ in range(50)]
    draw.shuffle(texts)
    return [(i, " ".join(text)) for i, text in enumerate(texts)]
