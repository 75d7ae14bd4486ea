"""Typed schemas of the stored tables."""

from pyspark.sql import types as T

HOTELS = T.StructType([
    T.StructField("hotel_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_geo", T.StringType()),
    T.StructField("parent_geo_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("last_updated", T.TimestampType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("hotel_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("rating", T.LongType()),
    T.StructField("additional_ratings", T.StringType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("helpful_votes", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("stay_date", T.DateType()),
    T.StructField("trip_type", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PHOTOS = T.StructType([
    T.StructField("photo_id", T.StringType()),
    T.StructField("hotel_id", T.StringType()),
    T.StructField("query_used", T.StringType()),
    T.StructField("result_rank", T.LongType()),
    T.StructField("url_regular", T.StringType()),
    T.StructField("url_thumb", T.StringType()),
    T.StructField("photographer_name", T.StringType()),
    T.StructField("photographer_username", T.StringType()),
    T.StructField("photo_page", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("likes", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("is_fallback", T.BooleanType()),
])

METRICS = T.StructType([
    T.StructField("hotel_id", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("average_sentiment", T.DoubleType()),
    T.StructField("positive_ratio", T.DoubleType()),
])

COUNTRY_STATS = T.StructType([
    T.StructField("hotel_id", T.StringType()),
    T.StructField("country_label", T.StringType()),
    T.StructField("review_count", T.LongType()),
])

REVIEW_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("hotel_id", T.StringType()),
    T.StructField("rating", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
])

# Raw spreadsheet headers (after trimming) and the table column each feeds.
HOTEL_HEADERS = {
    "locationId": "hotel_id",
    "name": "name",
    "parentGeo": "parent_geo",
    "parentGeoId": "parent_geo_id",
    "latitude": "latitude",
    "longitude": "longitude",
}
REVIEW_HEADERS = {
    "id": "review_id",
    "locationId": "hotel_id",
    "userId": "user_id",
    "username": "username",
    "language": "language",
    "rating": "rating",
    "additionalRatings": "additional_ratings",
    "createdDate": "created_date",
    "helpfulVotes": "helpful_votes",
    "title": "title",
    "text": "text",
    "stayDate": "stay_date",
    "tripType": "trip_type",
}
