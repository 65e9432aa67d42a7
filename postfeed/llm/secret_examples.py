"""Training tokens for the secret scanner: random keys and identifiers built from corpus words."""

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfeed.llm.batches import map_values
from postfeed.llm.columns import text_or_empty
from postfeed.llm.grouping import bounded_sample

# Alphabets used to encode keys: hexadecimal, base32, base36, base62 and base64.
_KEY_ALPHABETS = (
    f"{digits}abcdef",
    f"{digits}ABCDEF",
    f"{ascii_uppercase}234567",
    f"{ascii_uppercase}{digits}",
    f"{ascii_lowercase}{digits}",
    f"{ascii_letters}{digits}",
    f"{ascii_letters}{digits}+/",
    f"{ascii_letters}{digits}-_",
)
# Words common in source code identifiers, regardless of the corpus language.
_CODE_WORDS = (
    """abstract access account action adapter add address api application array async
    attribute auth backup base batch block body buffer build button bytes cache callback change
    check child class click client close code column command common component config connection
    content context control convert copy count create current custom data date debug default delete
    display document download driver dynamic edit element empty enable engine entry error event
    exception execute export factory field file filter find first format frame from function get
    global graph group handler header helper http image import index info init input instance
    interface internal item java job json key keyboard label layout length level library limit line
    link list load local lock log main manager map max message method model module name network next
    node null number object offset open option output package page parameter parse path policy pool
    process project property provider public query queue quick range read record remove request
    resource response result row run save schema search security select server service session set
    size socket source split start state status storage stream string style system table task test
    text thread time token type update user utils valid value version view window with work write
    zone""".split()
)

_PLAIN_WORD = r"(?<![A-Za-z0-9])[A-Z]?[a-z]{2,20}+(?!\w)"
_WORDS_PER_TEXT = 200
_TOKENS_PER_ROW = 40


def generate_labelled_tokens(
    docs: DataFrame, sample_size: int = 500, text: str = "text"
) -> DataFrame:
    """Generate ``token`` and ``is_random`` training rows, a fixed number per sample.

    Negative examples are words joined in the style of identifiers and URLs. The words come from a
    list of programming terms and from up to ``sample_size`` documents, so that long words in the
    corpus are not mistaken for secrets. Positive examples are randomly generated keys. An empty
    corpus still produces both classes.
    """
    sample = bounded_sample(docs.select(text_or_empty(text).alias("text")), sample_size)
    plain_words = F.regexp_extract_all("text", F.lit(_PLAIN_WORD), 0)
    words = F.slice(F.array_distinct(plain_words), 1, _WORDS_PER_TEXT)
    corpus_seeds = sample.select(F.xxhash64("text").alias("id"), words.alias("words"))
    code_seeds = docs.sparkSession.range(0, sample_size, 1, 1).withColumn(
        "words", F.lit(None)
    )
    schema = "array<struct<token string, is_random boolean>>"
    return corpus_seeds.union(code_seeds).select(
        F.inline(map_values(_generate_tokens, F.struct("*"), schema))
    )


def _generate_tokens(row: dict) -> list[tuple[str, bool]]:
    rng = Random(row["id"])
    words = row["words"] or _CODE_WORDS
    negatives = [
        (_generate_identifier(words, rng), False) for _ in range(_TOKENS_PER_ROW)
    ]
    alphabets = rng.choices(_KEY_ALPHABETS, k=_TOKENS_PER_ROW)
    return negatives + [
        ("".join(rng.choices(alphabet, k=32)), True) for alphabet in alphabets
    ]


def _generate_identifier(words: list[str], rng: Random) -> str:
    apply_case = rng.choice((str.lower, str.lower, str.title, str.upper))
    parts = [apply_case(word) for word in rng.choices(words, k=rng.randint(2, 5))]
    if rng.random() < 0.25:
        number = rng.choice((rng.randint(0, 300), rng.randint(1990, 2030), "v2", "64"))
        parts.insert(rng.randint(1, len(parts)), str(number))
    return rng.choice(("", "", "_", "-", "/")).join(parts)
