"""Synthetic training data for the secret scanner, for use when no hand-labelled data is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklake.llm.frames import sample_training_data

# Words that are common in source code, regardless of the language of the surrounding text.
CODE_WORDS = """
    abstract access account adapter address application array async attribute backup balance block buffer builder
    cache callback change check class client column command component config connection context controller copy count
    create current data default delete directory display document download element error event exception execute
    export factory field file filter find format function get global group handler header image index input instance
    interface internal item job json key layout length library link list load local manager map max message method
    model module name network next node number object offset option output package page parse path payment policy
    process product project property provider proxy public query queue read record remove request resource response
    result review row schema search security server service session set size source state status stream string
    system table task test text thread time type update user util value version view window with worker write
""".split()
WORDS_PER_IDENTIFIER = 4
TASKS = 8


def _identifiers(words: Column) -> Column:
    """Join words into an array of identifiers in common naming conventions."""
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    number = F.pmod(F.hash(words), F.lit(3000)).cast("string")
    return F.array(
        F.array_join(words, ""),
        F.upper(F.array_join(words, "")),
        pascal_case,
        F.concat(pascal_case, number),
        F.array_join(words, "_"),
        F.upper(F.array_join(words, "_")),
        F.array_join(F.array_insert(words, 2, number), "-"),
        F.array_join(F.array_insert(words, 2, number), "/"),
    )


def _random_strings(words: Column) -> Column:
    """Hash words into an array of synthetic secrets in common key encodings."""
    digest = F.sha2(F.array_join(words, " "), 512)
    base64 = F.base64(F.unhex(F.substring(digest, 1, 64)))
    url_safe = F.translate(F.base64(F.unhex(F.substring(digest, 65, 60))), "+/", "-_")
    base36 = F.concat(
        *(
            F.substring(F.conv(F.substring(digest, pos, 15), 16, 36), 2, 12)
            for pos in (1, 16)
        )
    )
    hexadecimal = F.substring(digest, 1, 16)
    return F.array(
        base64, url_safe, base36, F.lower(base36), hexadecimal, F.upper(hexadecimal)
    )


def generate_secret_samples(
    documents: DataFrame, text_col: str = "text", sample_bytes: int = 128 << 10
) -> DataFrame:
    """Generate rows of ``sample`` and ``is_secret`` from at most ``sample_bytes`` of the documents.

    Negative examples are identifiers. Half are built from corpus words, to avoid false positives in the corpus's
    languages, and half from source code words. Positive examples are digests. Documents without words yield no rows.
    """
    texts = sample_training_data(documents, text_col, F.lit(0), sample_bytes)
    pattern = rf"\b[A-Za-z][a-z]{{0,19}}\b(?: [a-z]{{1,20}}\b){{0,{WORDS_PER_IDENTIFIER - 1}}}"
    phrases = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("phrase")
    ).distinct()
    corpus_words = F.split(F.lower("phrase"), " ")
    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    word_indices = (
        F.pmod(F.hash("phrase", F.lit(pos)), F.lit(len(CODE_WORDS)))
        for pos in range(WORDS_PER_IDENTIFIER)
    )
    code_words = F.array(*(F.get(vocabulary, idx) for idx in word_indices))
    words = phrases.repartition(TASKS, "phrase").select(
        corpus_words.alias("own"), code_words.alias("code")
    )
    identifiers = F.concat(_identifiers(F.col("own")), _identifiers(F.col("code")))
    samples_by_label = F.create_map(
        F.lit(False), identifiers, F.lit(True), _random_strings(F.col("own"))
    )
    labelled = words.select(F.explode(samples_by_label).alias("is_secret", "samples"))
    return labelled.select(F.explode("samples").alias("sample"), "is_secret")
