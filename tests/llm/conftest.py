import pytest

# All texts and personal data here are made up for the tests.
PROSE = " ".join(f"word{k} goes on and ends here." for k in range(30))
TEXTS = [
    (1, PROSE),
    (2, PROSE.replace(" ", "\n ")),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (6, "Mail a.b@mail.example.com_x@y.zz or 10.0.0.255, 300.1.1.1 or 4111 1111 1111 1111."),
    (7, "Call +1 (555) 010-9999 now, it's the ’80s ñandú 漢字 don't  you'll 'quote' 😀 end"),
    (8, "ab" * 40_000 + " " + "7" * 30_000),
    (9, "\n".join(["Home | News | About | Help"] * 20) + "\n" + PROSE[:200]),
    (10, "again " * 80),
    (None, "no id " + PROSE),
    (None, "no id " + PROSE),
    (12, PROSE + " One more."),
    (12, PROSE + " One more."),
]
#: Extra columns take names that the operators use themselves.
SCHEMA = "doc_id long, text string, kept string, length int, key int, code int, row int, value int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, None, 1, 2, 3, 4, 5) for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
