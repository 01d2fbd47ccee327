import pytest

WORDS = "amber birch cedar delta ember fjord grove heron islet jetty kiosk lotus maple north ocean pearl quill river stone tiger".split()


@pytest.fixture(scope="session")
def prose():
    """Made-up text of any length that differs for each seed: sentences of three to eleven words."""
    import random

    def make(seed, words=120):
        rnd, out = random.Random(seed), []
        while len(out) < words:
            size = rnd.randint(3, 11)
            out += [rnd.choice(WORDS) + rnd.choice(WORDS) for _ in range(size - 1)] + [rnd.choice(WORDS) + "."]
        return " ".join(out)

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents with null and empty texts; its extra columns have names that operators also use."""

    def make(texts):
        rows = [(i, t, "en", i, "x", 1.5) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, size bigint, label string, score double")

    return make
