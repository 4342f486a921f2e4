"""Test chat message splitting and delivery. All messages and addresses are synthetic test data."""

import io
import random
from urllib.parse import parse_qs
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import col, lit, when

from marketscreen.jobs.delivery import deliver
from marketscreen.operators.messages import split_messages, with_text
from marketscreen.plans.messages import chat_message_parts
from marketscreen.sources.chat import chat_service
from tests.builders import make_df
from tests.comparing import assert_same_rows, connect_duckdb, collect_sorted_rows


def cut(body, markdown, limit):
    max_chars = limit - 8 * bool(markdown)
    body = body or ""
    while body:
        end = (
            max_chars
            if len(body) <= max_chars
            else body.rfind("\n", 0, max_chars) + 1 or max_chars
        )
        yield f"``` {body[:end]} ```" if markdown else body[:end]
        body = body[end:]


def expected_parts(messages, limit):
    for message_id, markdown, body in messages:
        for part_number, part in enumerate(cut(body, markdown, limit), start=1):
            assert len(part) <= limit
            yield message_id, part_number, part


def test_splits_at_line_breaks_and_preserves_content(spark):
    rng = random.Random(9)
    bodies = [None, *("".join(rng.choices("ab 🚀`\r\n", k=size)) for size in range(80))]
    rows = [
        (message_id, rng.choice([True, False, None]), body)
        for message_id, body in enumerate(bodies)
    ]
    messages = with_text(make_df(spark, rows, "id int, markdown boolean, body string"))
    actual = collect_sorted_rows(split_messages(messages, 14), "id", "part", "text")
    assert_same_rows(actual, expected_parts(rows, 14))
    with pytest.raises(ValueError, match="limit"):
        split_messages(messages, 8)


def test_queued_message_parts_match_reference(spark, medium_data):
    statement = "SELECT DISTINCT message_id, markdown, body FROM queued_messages"
    expected = list(
        expected_parts(connect_duckdb(medium_data).execute(statement).fetchall(), 4096)
    )
    assert any(part_number > 1 for _, part_number, _ in expected)
    assert_same_rows(
        collect_sorted_rows(chat_message_parts(spark, medium_data)), expected
    )


def test_resends_only_retryable_failures_and_updated_messages(spark, store, chat):
    def enqueue(*messages):
        chat.post(
            make_df(spark, messages, "report string, as_of bigint, text string"), False
        )

    def send(failing_as_of=None, error_status=500, **options):
        sent_texts = []

        def fake_chat_service(parts):
            sent_texts.extend(text for (text,) in collect_sorted_rows(parts, "text"))
            status = when(col("as_of") == lit(failing_as_of), error_status).otherwise(
                200
            )
            return parts.withColumns(
                {"fetched_at": col("as_of"), "http_status": status}
            )

        deliver(store.outbox, store.receipts, fake_chat_service, **options)
        return sent_texts

    enqueue(("notice", 1, "a & 100%"), ("notice", 2, "b"), ("notice", 3, "c"))
    assert send(failing_as_of=2) == ["a & 100%", "b", "c"]
    assert send(run=1) == []
    enqueue(("notice", 3, "corrected"))
    assert send(failing_as_of=2, error_status=403) == ["b", "corrected"]
    assert send() == []


@pytest.mark.parametrize("refusal, resent", [(429, "&c"), (400, "")])
def test_parts_are_sent_in_order_and_failure_blocks_later_parts(
    spark, store, chat, tmp_path, refusal, resent
):
    def send(second_status):
        log = tmp_path / f"requests-{second_status}.log"
        log.touch()

        def open_url(url, timeout, data):
            assert url == "https://chat.invalid/send"
            with log.open("ab") as log_file:
                log_file.write(data + b"\n")
            return addinfourl(
                io.BytesIO(), {}, url, second_status if b"%26" in data else 200
            )

        service = chat_service(
            "https://chat.invalid/send", 4, attempts=1, open_url=open_url
        )
        deliver(store.outbox, store.receipts, service, limit=9)
        return list(map(parse_qs, log.read_text().splitlines()))

    def make_expected_requests(parts):
        common_params = {"chat_id": ["7"], "parse_mode": ["MarkdownV2"]}
        return [common_params | {"text": [f"``` {part} ```"]} for part in parts]

    messages = [("alert", 2, "d"), ("notice", 1, "a&c")]
    chat.post(make_df(spark, messages, "report string, as_of bigint, text string"))
    assert send(refusal) == make_expected_requests("a&d")
    assert send(200) == make_expected_requests(resent)
