"""Line formats for play counts, the artist catalogue and artist aliases."""

from pyspark.sql import functions as F

from lodemill.sources.records import Field, LineFormat, id_field

# "user artist count", separated by single spaces.
PLAY_FORMAT = LineFormat(
    fields=(
        id_field("user_id"),
        id_field("artist_id"),
        Field("play_count", "int", required=True),
    ),
    separator=" ",
    tidy=F.rtrim,
)

# Parses only the two leading ids of a play line and ignores the rest.
PLAY_IDS_FORMAT = LineFormat(
    fields=(id_field("user_id"), id_field("artist_id")),
    separator=" ",
    tidy=lambda line: F.substring_index(line, " ", 2),
)

# "id<tab>name". The name may be empty or contain tabs; surrounding spaces and control characters are trimmed.
ARTIST_FORMAT = LineFormat(
    fields=(id_field("artist_id"), Field("name", "string")),
    separator="\t",
    open_ended=True,
    tidy=lambda line: F.regexp_replace(
        line, r"(?s)\t[\x00-\x20]*+(.*[^\x00-\x20])?.*", "\t$1"
    ),
)

# "alias id<tab>canonical id". A missing alias id is a known quirk of the source, so it is skipped without error.
ALIAS_FORMAT = LineFormat(
    fields=(id_field("artist_id"), id_field("canonical_id")),
    separator="\t",
    tidy=lambda line: F.rtrim(line, F.lit("\t")),
    skip=lambda line: line.rlike(r"\A\t[^\t]++\t*+\z"),
)
