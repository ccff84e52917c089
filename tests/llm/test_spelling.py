import random
import re
from collections import Counter

import wxlayers.llm.spelling as spelling
from tests.llm.samples import documents, odd_documents


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(texts):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in counts if one_edit_apart(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    forms = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return sorted((w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items())


def misspelled_texts(rng):
    """Made-up words and variants of them, at frequencies that form chains."""
    texts = []
    for base in ("weather", "éclairage", "aabbaabb", "stations", "x" * 70, "Sensor÷ß"):
        word, times = base, 700
        while times >= 5:
            for _ in range(3):
                at, letter = rng.randrange(len(word)), rng.choice("abeéÿÉ")
                variant = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
                texts += [f"{variant}, {word}!"] * (times // 50)
            texts += [word] * times
            word, times = variant, times // 8
    rng.shuffle(texts)
    return texts


def test_variants_match_brute_force(spark, monkeypatch):
    for seed, blocks in ((1, spelling.MOST_BLOCKS), (2, 8)):  # few blocks: many filters, each too full to tell much
        monkeypatch.setattr(spelling, "MOST_BLOCKS", blocks)
        docs = documents(spark, misspelled_texts(random.Random(seed))).repartition(3).unionAll(odd_documents(spark))
        expected = expected_variants([r["text"] for r in docs.select("text").collect()])
        assert any(form and root != form for _, form, root, *_ in expected)
        assert sorted(map(tuple, spelling.spelling_variants(docs).collect())) == expected


def test_tables_without_words(spark):
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
    assert spelling.spelling_variants(documents(spark, [None, "", "short words"])).count() == 0
