"""Build the three email message types and their request payloads for the mail sender."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.text import format_candidate_count, fold, prefilled_form_url
from matchflow.functions.times import DISPLAY_DATE_FORMAT
from matchflow.options import RunOptions
from matchflow.plans.reports import download_url

# Settings required by each message type.
_SHARED_SETTINGS = ("send_email_from", "unsubscribe_group_id", "feedback_form_url")
CANDIDATE_LIST_SETTINGS = (*_SHARED_SETTINGS, "candidates_template_id")
NO_CANDIDATES_SETTINGS = (*_SHARED_SETTINGS, "no_candidates_template_id")
NEEDS_REQUEST_SETTINGS = (*_SHARED_SETTINGS, "needs_template_id", "needs_form_url")


class MessageBuilder:
    """Builds a run's messages from its mailing plan. All message types share the same schema."""

    def __init__(self, settings: Mapping[str, str], options: RunOptions) -> None:
        self.settings = settings
        self.options = options

    def candidate_lists(self, plan: DataFrame) -> DataFrame:
        """Build a message with the match count and report download link for each facility with matches."""
        return self._compose(
            plan.filter("action = 'candidate_list'"),
            "candidate_list",
            "candidates_template_id",
            fold("contact_email"),
            facility_name=F.col("facility_name"),
            candidate_count_string=format_candidate_count(F.col("match_count")),
            download_url=download_url(self.options),
        )

    def no_candidate_notices(self, plan: DataFrame) -> DataFrame:
        """Build one-time notices for facilities with no matches. The recipient address is not normalized."""
        recipients = plan.filter("action = 'no_candidates'")
        return self._compose(
            recipients,
            "no_candidates",
            "no_candidates_template_id",
            F.col("contact_email"),
        )

    def needs_requests(self, plan: DataFrame) -> DataFrame:
        """Build messages asking each facility to report its staffing needs."""
        return self._compose(
            plan.filter("action = 'sent'"),
            "needs_request",
            "needs_template_id",
            fold("contact_email"),
            facility_name=F.col("facility_name"),
            needs_form_url=prefilled_form_url(
                self.settings["needs_form_url"], "facility_id"
            ),
        )

    def _compose(
        self,
        recipients: DataFrame,
        kind: str,
        template_key: str,
        to_email: Column,
        **data: Column,
    ) -> DataFrame:
        data |= {
            "name": F.col("contact_name"),
            "date": self.options.date_text(DISPLAY_DATE_FORMAT),
            "feedback_form_url": prefilled_form_url(
                self.settings["feedback_form_url"], "facility_id"
            ),
        }
        map_entries = chain.from_iterable(
            (F.lit(key), data[key]) for key in sorted(data)
        )
        return recipients.select(
            F.lit(kind).alias("kind"),
            "facility_id",
            to_email.alias("to_email"),
            F.lit(self.settings["send_email_from"]).alias("from_email"),
            F.lit(self.settings[template_key]).alias("template_id"),
            F.lit(int(self.settings["unsubscribe_group_id"]))
            .cast("long")
            .alias("group_id"),
            F.create_map(*map_entries).alias("template_data"),
        )


def build_envelopes(messages: DataFrame, options: RunOptions) -> DataFrame:
    """Apply the run's recipient and reply-to overrides, and add the JSON `request_body` column."""

    def email_struct(column: str) -> Column:
        return F.struct(F.col(column).alias("email"))

    personalization = F.struct(
        F.array(email_struct("to_email")).alias("to"),
        F.col("template_data").alias("dynamic_template_data"),
    )
    request = F.struct(
        F.array(personalization).alias("personalizations"),
        email_struct("from_email").alias("from"),
        email_struct("reply_to").alias("reply_to"),
        F.struct("group_id").alias("asm"),
        "template_id",
    )
    return (
        messages.withColumn(
            "to_email",
            F.lit(options.redirect_to) if options.redirect_to else F.col("to_email"),
        )
        .withColumn(
            "reply_to",
            F.lit(options.reply_to) if options.reply_to else F.col("from_email"),
        )
        .withColumn("request_body", F.to_json(request))
    )
