"""Column expressions shared by the decoders, operators and reports."""

from revstream.functions.text import (
    POLL_COMMENT_CHARS, STREAM_COMMENT_CHARS, actor_label, clip_comment,
    delta_label, language_of, new_page_label, wiki_of,
)
from revstream.functions.times import (
    epoch_minute, event_time_of, floor_time, hour_floor, iso_time, minute_floor,
    parse_event_time, time_of_day, utc_date, utc_wall_clock,
)
from revstream.functions.values import (
    bot_or_false, bot_percent, byte_delta, has_bot_flag, is_new_page,
)

__all__ = [
    "POLL_COMMENT_CHARS", "STREAM_COMMENT_CHARS", "actor_label", "clip_comment",
    "delta_label", "language_of", "new_page_label", "wiki_of", "epoch_minute",
    "event_time_of", "floor_time", "hour_floor", "iso_time", "minute_floor",
    "parse_event_time", "time_of_day", "utc_date", "utc_wall_clock",
    "bot_or_false", "bot_percent", "byte_delta", "has_bot_flag", "is_new_page",
]
