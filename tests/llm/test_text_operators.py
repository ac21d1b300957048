import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pacekeep.llm import licences
from pacekeep.llm.characters import character_counts
from pacekeep.llm.decontamination import drop_contaminated, find_benchmark_passages
from pacekeep.llm.licences import find_licences, known_licences
from pacekeep.llm.lookups import look_up
from pacekeep.llm.near_duplicates import drop_near_duplicates, near_duplicates
from pacekeep.llm.personal_data import mask_personal_data, summarise_personal_data
from pacekeep.llm.repeats import remove_repeats
from pacekeep.llm.words import words_of
from tests.llm.corpus import DOCS, awkward, documents, family, prose

LAST = 1 << 63


def words(text: str | None) -> list[str]:
    return [word for word in re.split("[ \t-\r]+", text or "") if word]


def key(row):
    return tuple((value is None, value) for value in row)


@pytest.mark.parametrize(("length", "tree_words"), [(50, 1 << 16), (50, 300), (7, 1 << 16), (7, 0)])
def test_repeats_equal_a_search_through_all_earlier_documents(spark, length, tree_words):
    rows, expected = awkward(), []
    runs = {}
    for doc, text in rows:
        own = words(text)
        for i in range(len(own) - length + 1):
            run = tuple(own[i : i + length])
            runs[run] = min(runs.get(run, LAST), LAST if doc is None else doc)
    for doc, text in rows:
        own, gone = words(text), set()
        for i in range(len(own) - length + 1):
            if runs[tuple(own[i : i + length])] < (LAST if doc is None else doc):
                gone |= set(range(i, i + length))
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        expected.append((doc, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = remove_repeats(documents(spark, rows), length, tree_words).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_common_and_rare_keys_find_their_values(spark):
    rows = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id div 4) as key")
    values = rows.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("key != 7")
    found = look_up(rows, values, ["key"]).select("id", "key", "first")
    expected = rows.join(values.drop("copies"), "key").select("id", "key", "first")
    assert sorted(found.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("size", [2, 5])
@pytest.mark.parametrize("corpus", [awkward, family])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, size, corpus):
    rows, sets = corpus(), {}
    for doc, text in rows:
        own = words((text or "").lower())
        sets[doc] = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set())
    component = {doc: doc for doc in sets if doc is not None}
    for _ in component:
        for a in component:
            for b in component:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(documents(spark, rows), size).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.component_id == component.get(row.doc_id)
        assert row.kept == (row.doc_id is None or row.doc_id == row.component_id)
        assert row.doc_id is None or row.n_shingles == len(sets[row.doc_id])


def test_dropping_near_duplicates_keeps_columns_and_one_of_each(spark):
    kept = drop_near_duplicates(documents(spark, awkward()))
    assert kept.columns == [field.split()[0] for field in DOCS.split(", ")]
    ids = [row.doc_id for row in kept.collect()]
    assert {6, 4, 1, 2, 3} <= set(ids) and not {5, 7, 8, 9, 15} & set(ids)


def test_personal_data_equals_plain_regular_expressions(spark):
    # Made-up addresses and numbers; 4539578763621486 passes the Luhn check.
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    valid = {
        "email": lambda match, digits: True,
        "ip": lambda match, digits: all(int(part) <= 255 for part in match.split(".")),
        "card": lambda match, digits: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda match, digits: 9 <= len(digits) <= 15,
    }
    texts = [
        None, "", "ä😀 a.b@c.de_x@y.org a@b@c.d.e, +1 (555) 010-9999.", "1.2.3.4.5.6.7.8 256.1.1.1 007.1.1.1",
        "4539 5787 6362 1486 4539-5787-6362-1487 " + "9" * 5000, "+1+22 333 444 555+1", "x" * 20000 + "@a.b" + " 10.0.0.1" * 300,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[3])]
    found = summarise_personal_data(documents(spark, rows)).collect()
    expected = []
    for doc, text in rows:
        spans = [
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, pattern) in enumerate(patterns.items())
            for match in re.finditer(pattern, text or "")
            if valid[kind](match[0], re.sub("[^0-9]", "", match[0]))
        ]
        expected.append((doc, ",".join(name for _, _, name in sorted(spans))))
    assert sorted([(row.doc_id, row.base) for row in found], key=key) == sorted(expected, key=key)


def test_context_reveals_identifiers_of_unknown_form(spark):
    # Made-up keys: most have a usual form, the last one does not, but stands behind the same words.
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(12)] + ["Zx81-abc-77qq"]
    docs = documents(spark, [(i, f'{prose(i, 9)} token = "{key}" {prose(i, 5)}') for i, key in enumerate(keys)])
    masked = {row.doc_id: row.text for row in mask_personal_data(docs).collect()}
    assert all('token = "<SECRET>" ' in text for text in masked.values())
    assert masked[12] == f'{prose(12, 9)} token = "<SECRET>" {prose(12, 5)}'


def test_context_of_every_kind_reveals_values_of_unknown_form(spark):
    # Made-up addresses and numbers; the card numbers pass the Luhn check, the last value of each kind has no valid form.
    cards = ["4539578763621486", "4111111111111111", "5555555555554444", "4012888888881881", "378282246310005", "6011111111111117"]
    values = {
        "Phone: ": [f"+1 555 010 99{i}0" for i in range(6)] + ["555-123-4567", "(555) 123-4568"],
        "Card: ": [*cards, "4539 5787 6362 1487"],
        "Mail = ": [f"some{i}@example.org" for i in range(6)] + ["root@localhost"],
        "Address: ": [f"10.0.0.{i}" for i in range(6)] + ["fe80::1ff:fe23:4567:890a"],
    }
    kinds = dict(zip(values, ("PHONE", "CARD", "EMAIL", "IP"), strict=True))
    rows = [(label, value) for label, own in values.items() for value in own]
    docs = documents(spark, [(i, f"{prose(i, 9)} {label}{value} {prose(i, 5)}") for i, (label, value) in enumerate(rows)])
    masked = {row.doc_id: row.text for row in mask_personal_data(docs).collect()}
    assert masked == {i: f"{prose(i, 9)} {label}<{kinds[label]}> {prose(i, 5)}" for i, (label, _) in enumerate(rows)}


def test_a_few_identifiers_do_not_make_a_context_personal(spark):
    # Made-up addresses and host names behind one label, and checksums behind theirs.
    values = [f"Host: 10.0.1.{i}" for i in range(36)] + [f"Host: server-{i}rack49" for i in range(60)]
    values += [f"sha256: {hashlib.sha256(bytes([i])).hexdigest()}" for i in range(9)]
    masked = mask_personal_data(documents(spark, list(enumerate(values)))).orderBy("doc_id").collect()
    assert [row.text for row in masked] == ["Host: <IP>"] * 36 + values[36:]


def test_contexts_learn_from_values_that_other_contexts_reveal(spark):
    # Made-up keys: those without a usual form stand behind "token" first, then alone behind "Key".
    usual, odd = [hashlib.sha1(bytes([i])).hexdigest() for i in range(60)], [f"Zx{i}-abc-77qq" for i in range(9)]
    values = [f"token = {key}" for key in usual + odd] + [f"Key: {key}" for key in [*odd, "last-88-Yw"]]
    masked = mask_personal_data(documents(spark, list(enumerate(values)))).collect()
    assert {row.text for row in masked} == {"token = <SECRET>", "Key: <SECRET>"}


def test_benchmark_passages_are_found_with_changed_words(spark):
    items = {1: prose(21, 30), 2: prose(22, 12), 3: "two words", 4: None}
    changed = items[1].split()
    changed[4] = changed[13] = changed[22] = "other"
    texts = {
        1: prose(31, 50) + " " + items[1], 2: prose(32, 9) + "\n" + " ".join(changed) + " " + prose(33, 9),
        3: items[2].upper(), 4: prose(34, 5000), 5: None, 6: "", 7: "two words", 8: " ".join(items[1].split()[:9]),
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = documents(spark, texts)
    found = {(row.doc_id, row.item_id): row for row in find_benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (3, 2)}
    assert found[1, 1].doc_word == 50 and found[3, 2].matched_words == 12
    assert {row.doc_id for row in drop_contaminated(docs, benchmark).collect()} == {4, 5, 6, 7, 8}
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_passages_are_found_with_any_word_changed(spark):
    items = {length: prose(50 + length, length).split() for length in (4, 5, 6, 7, 8)}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    texts = {}
    for length, item in items.items():
        for changed in range(length):
            own = [*item[:changed], "xyzzy", *item[changed + 1 :]]
            texts[10 * length + changed] = f"{prose(length, 20)} {' '.join(own)} {prose(changed, 20)}"
    found = find_benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(doc, doc // 10) for doc in texts if doc >= 50}


def test_benchmark_passages_equal_a_comparison_of_all_alignments(spark):
    draw = random.Random(11)
    items = {i: prose(60 + i, draw.choice([5, 6, 7, 9, 14, 20, 33])).split() for i in range(25)}
    texts = {}
    for doc in range(120):
        item = items[draw.randrange(25)]
        part = item[draw.randrange(max(1, len(item) - 20)) :]
        changed = [word if draw.random() > doc % 4 / 12 else "xyzzy" for word in part]
        texts[doc] = [*prose(doc, draw.randrange(30)).split(), *changed, *prose(-doc, draw.randrange(30)).split()]
    expected = set()
    for doc, words in texts.items():
        for i, item in items.items():
            window = min(20, len(item))
            for shift in range(-len(item), len(words)):
                agree = [0 <= shift + k < len(words) and words[shift + k] == word for k, word in enumerate(item)]
                if any(5 * sum(agree[k : k + window]) >= 4 * window for k in range(len(item) - window + 1)):
                    expected.add((doc, i))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = find_benchmark_passages(documents(spark, {doc: " ".join(words) for doc, words in texts.items()}), benchmark)
    assert {(row.doc_id, row.item_id) for row in found.collect()} == expected
    assert 40 < len(expected) < 120


def test_characters_of_very_long_words_are_counted():
    words = words_of(pa.array([b"Ab " + b"a" * 100_000 + b"B!! 12", b"x" * 65_536]), lower=False)
    counts = character_counts(words)
    assert [counts[name].tolist() for name in ("lower", "upper", "shout", "digit")] == [
        [1, 100_000, 0, 65_536], [1, 1, 0, 0], [0, 2, 0, 0], [0, 0, 2, 0]
    ]


def test_licences_are_recognised_in_other_spellings(spark):
    known = known_licences(spark)
    mit = known.where("licence = 'MIT' and text like '%Permission%'").first().text
    texts = {
        1: mit.replace("<year> <copyright holders>", "2031 Some One").upper().replace("\n", "\r\n"),
        2: prose(1, 30) + "\n  released under the MIT licence\n" + prose(2, 9), 3: mit[:-40], 4: None, 5: "", 6: prose(3, 30),
    }
    found = {(row.doc_id, row.licence, row.whole_text, row.n_lines) for row in find_licences(documents(spark, texts), known).collect()}
    assert {row[:3] for row in found if row[0] == 1} == {(1, "MIT", True)}
    assert {row for row in found if row[0] != 1} == {(2, "MIT", False, 1)}


def test_whole_licences_are_recognised_with_and_without_title(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    texts = {file.stem.split("_")[0]: file.read_text() for file in sorted(folder.glob("*.txt"), reverse=True)}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= set(texts)
    cases = list(texts.items())
    cases += [
        ("MIT", texts["MIT"].replace("MIT License\n", "", 1)), ("BSD-3-Clause", "BSD 3-Clause License\n\n" + texts["BSD-3-Clause"]),
        ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0]), ("GPL-3.0", texts["GPL-3.0"].split("Version 3, 29 June 2007", 1)[1]),
        ("GPL-2.0", texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")),
    ]
    found = find_licences(documents(spark, [(i, text) for i, (_, text) in enumerate(cases)]), known_licences(spark)).collect()
    assert sorted((row.doc_id, row.licence) for row in found if row.whole_text) == [(i, licence) for i, (licence, _) in enumerate(cases)]
    notices = [(i, f"{prose(i, 9)}\n# SPDX-License-Identifier: {licence}\n{prose(i, 5)}") for i, licence in enumerate(texts)]
    found = find_licences(documents(spark, notices), known_licences(spark)).collect()
    assert sorted((row.doc_id, row.licence, row.n_lines) for row in found) == [(i, licence, 1) for i, licence in enumerate(texts)]


@pytest.mark.parametrize(
    "operator", [remove_repeats, near_duplicates, summarise_personal_data, mask_personal_data, drop_near_duplicates]
)
def test_no_rows_give_no_rows(spark, operator):
    assert operator(documents(spark, {1: "a"}).limit(0)).count() == 0
