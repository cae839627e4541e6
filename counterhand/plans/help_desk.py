"""Jobs that answer help questions from the FAQ."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from counterhand.artifacts import Artifacts
from counterhand.models.encoders import Encoder, hashed_encoder
from counterhand.operators import faq
from counterhand.operators.faq import HelpSheet
from counterhand.operators.neighbours import ProbeSettings, approximate_index
from counterhand.sources import storage
from counterhand.sources.tables import read_table

QUESTION_KEY = ("question_id",)
ANSWER_COLUMNS = ("question_id", "faq_id", "score", "answer")


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return faq.index_by_embedding(read_table(spark, data_dir, "faq"))


def _answer_questions(
    spark: SparkSession, data_dir: str, help_sheet: HelpSheet
) -> DataFrame:
    questions = read_table(spark, data_dir, "help_questions")
    return help_sheet.answer(
        questions, QUESTION_KEY, faq.normalised_embedding()
    ).select(*ANSWER_COLUMNS)


def faq_index_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and return the FAQ index of unit vectors, overwriting any existing index.

    Entries without a valid embedding are quarantined.
    """
    folder = output_dir or storage.new_work_folder(spark, "faq-index")
    return (
        Artifacts(spark, folder)
        .build(data_dir, ["faq_index"], afresh=True)
        .table("faq_index")
    )


def cosine_scores(spark: SparkSession, data_dir: str, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` most similar FAQ entries per question, with their cosine similarity."""
    questions = read_table(spark, data_dir, "help_questions")
    help_sheet = HelpSheet.open(_entries(spark, data_dir), k=top_k)
    return help_sheet.most_similar(questions, QUESTION_KEY, faq.normalised_embedding())


def faq_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question with the most similar entry, or with a fallback if none is close."""
    return _answer_questions(spark, data_dir, HelpSheet.open(_entries(spark, data_dir)))


def faq_answer_approx(
    spark: SparkSession, data_dir: str, probing: ProbeSettings = ProbeSettings()
) -> DataFrame:
    """Answer each question using approximate nearest neighbour search, for very large FAQs."""
    make_index = partial(approximate_index, probing=probing)
    help_sheet = HelpSheet.open(_entries(spark, data_dir), make_index=make_index)
    return _answer_questions(spark, data_dir, help_sheet).selectExpr(
        *QUESTION_KEY, "faq_id", "IF(faq_id IS NULL, NULL, score) AS score"
    )


def faq_answer_from_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Answer each question from its raw text, encoding the FAQ only once."""
    folder = output_dir or storage.new_work_folder(spark, "faq-text")
    encoder = encoder or hashed_encoder()
    artifacts = Artifacts(spark, folder, encoder).build(
        data_dir, ["faq_text_index"], afresh=True
    )
    help_sheet = HelpSheet.open(artifacts.table("faq_text_index"), encoder.width)
    questions = read_table(spark, data_dir, "help_questions")
    answers = help_sheet.answer(
        questions, QUESTION_KEY, encoder.encode_in_batches("text")
    )
    return answers.select(*ANSWER_COLUMNS)


def faq_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions answered by each FAQ entry and by the fallback."""
    return faq.compute_coverage(
        read_table(spark, data_dir, "faq"), faq_answer(spark, data_dir)
    )
