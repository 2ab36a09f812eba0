"""Distributed annotation of pending emails with caller-supplied functions.

Rendering a screenshot and asking a vision model about it are external
calls, so they are taken as plain Python functions and run inside
``mapInPandas`` tasks; the number of partitions bounds how many calls run
at once.  Each row records ``completed`` (rendered and annotated),
``partial`` (one of the two) or ``failed``, with the errors as a JSON list, so
one failing message never fails the job.
"""

from __future__ import annotations

import json
import re
import sys
from datetime import datetime, timezone
from typing import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANALYSES_SCHEMA = (
    "email_id string, sender_email string, subject string, date_received timestamp, sender_domain string, "
    "screenshot_path string, screenshot_url string, gpt_analysis string, num_products_featured long, "
    "processing_status string, errors string, raw_email_data string, analysis_timestamp timestamp"
)
_FIELDS = [c.split()[0] for c in ANALYSES_SCHEMA.split(", ")]

Renderer = Callable[[dict], "tuple[str, str] | None"]
Annotator = Callable[[dict, "str | None"], "dict | str"]


def _annotate_rows(renderer: Renderer | None, annotator: Annotator | None, stamp) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for message in batch.to_dict("records"):
                errors, path, url, analysis = [], None, None, None
                if renderer is not None:
                    try:
                        rendered = renderer(message)
                        if rendered:
                            path, url = rendered
                    except Exception as exc:  # recorded on the row
                        errors.append(f"render: {exc}")
                if annotator is not None:
                    try:
                        result = annotator(message, url)
                        analysis = result if isinstance(result, str) else json.dumps(result)
                    except Exception as exc:  # recorded on the row
                        errors.append(f"annotate: {exc}")
                else:
                    errors.append("annotate: no annotator configured")
                status = "completed" if url and analysis else "partial" if url or analysis else "failed"
                count = None
                if analysis:
                    try:
                        value = json.loads(analysis).get("num_products_featured")
                        count = value if isinstance(value, int) and not isinstance(value, bool) else None
                    except (ValueError, AttributeError):
                        count = None
                out.append({
                    "email_id": message.get("email_id"), "sender_email": message.get("sender_email"),
                    "subject": message.get("subject"), "date_received": message.get("date_received"),
                    "sender_domain": message.get("sender_domain"), "screenshot_path": path,
                    "screenshot_url": url, "gpt_analysis": analysis if status != "failed" else None,
                    "num_products_featured": count, "processing_status": status,
                    "errors": json.dumps(errors) if errors else None,
                    "raw_email_data": json.dumps({"sender_email": message.get("sender_email"),
                                                  "subject": message.get("subject")}),
                    "analysis_timestamp": stamp,
                })
            frame = pd.DataFrame(out, columns=_FIELDS)
            for c in ("date_received", "analysis_timestamp"):
                frame[c] = pd.to_datetime(frame[c], utc=True)
            yield frame
    return run


def annotate_emails(pending: DataFrame, annotator: Annotator | None, renderer: Renderer | None = None,
                    as_of=None, partitions: int | None = None) -> DataFrame:
    """Annotation rows (the analyses table's columns) for each pending message.

    ``pending`` carries email_id, sender_email, sender_domain, subject,
    date_received, text_content and html_content; the annotator sees its other
    columns too.
    """
    stamp = pd.Timestamp(as_of, tz="UTC") if as_of else pd.Timestamp(datetime.now(timezone.utc))
    rows = pending
    if partitions:
        rows = rows.repartition(partitions, "email_id")
    return rows.mapInPandas(_annotate_rows(renderer, annotator, stamp), ANALYSES_SCHEMA)


_PERCENT = re.compile(r"(\d{1,2})\s*%")
_IMAGE = re.compile(r"<img\b", re.IGNORECASE)


def text_annotator(message: dict, screenshot_url=None) -> dict:
    """An offline annotator for runs without a vision model: reads what the message text states.

    Discount, unsubscribe link and image count are read from the text; theme, tone
    and flow type are taken from the message's columns of those names, which label
    models fill (``operators.labels``).  All other fields stay NULL.
    """
    subject = message.get("subject") or ""
    html = message.get("html_content") or ""
    text = message.get("text_content") or ""
    found = _PERCENT.search(subject) or _PERCENT.search(text)
    flow = message.get("flow_type")
    return {
        "flow_vs_campaign": flow and ("campaign" if flow == "none" else "flow"), "flow_type": flow,
        "campaign_theme": message.get("campaign_theme"), "event_or_seasonality": None,
        "discount_percent": found.group(1) if found else "none", "design_level": None,
        "emotional_tone": message.get("emotional_tone"), "image_vs_text_ratio": None,
        "num_products_featured": len(_IMAGE.findall(html)),
        "unsubscribe_visible": "unsubscribe" in (html + " " + text).lower(),
        "personalization_used": None, "social_proof_used": None, "visual_content": [],
    }
