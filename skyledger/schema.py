"""Flight record schema and column groups."""

# Flight record fields in export order, with their data types after import.
RECORD_TYPES = {
    "flight_id": "string",
    "flight_date": "date",
    "month_name": "string",
    "day_of_week": "string",
    "departure_city": "string",
    "arrival_city": "string",
    "route_type": "string",
    "aircraft_type": "string",
    "flight_duration_minutes": "double",
    "passengers": "int",
    "seat_capacity": "int",
    "load_factor_pct": "double",
    "ticket_price_usd": "double",
    "revenue_usd": "double",
    "delay_minutes": "double",
    "delay_category": "string",
    "on_time_status": "string",
    "weather_condition": "string",
    "fuel_consumption_liters": "double",
    "co2_emissions_kg": "double",
    "customer_rating": "double",
}

# Header row of a CSV export.
EXPORT_HEADER = (
    "Flight_ID,Date,Month,Day_of_Week,Departure_City,Arrival_City,Route_Type,Aircraft_Type,"
    "Flight_Duration_Minutes,Passengers,Seat_Capacity,Load_Factor_%,Ticket_Price_USD,Revenue_USD,"
    "Delay_Minutes,Delay_Category,On_Time_Status,Weather_Condition,Fuel_Consumption_Liters,"
    "CO2_Emissions_kg,Customer_Rating"
)

# Key columns: a record's unique position in the source, and the ID of a feed message.
ROW_KEY = "row_no"
MESSAGE_KEY = "message_id"

RECORD_COLUMNS = tuple(RECORD_TYPES)
MEASURES = tuple(
    name for name, data_type in RECORD_TYPES.items() if data_type in ("int", "double")
)

# Measures whose outliers are clipped before analysis and monitored in the feed.
LONG_TAILED_MEASURES = ("delay_minutes", "revenue_usd", "fuel_consumption_liters")

# String columns that can be label-encoded for use in models.
CATEGORICAL_COLUMNS = (
    "route_type",
    "aircraft_type",
    "delay_category",
    "on_time_status",
    "weather_condition",
    "day_of_week",
    "month_name",
)

# Label-encoded predictors. Excludes delay_category and on_time_status, which would leak the delay target.
ENCODED_PREDICTORS = (
    "route_type_enc",
    "aircraft_type_enc",
    "weather_condition_enc",
    "day_of_week_enc",
    "month_name_enc",
)

# String columns that are one-hot encoded in the batch report delay model.
CATEGORICAL_EFFECTS = ("route_type", "aircraft_type", "weather_condition")

CITY_PAIR = ("departure_city", "arrival_city")
ROUTE_SEPARATOR = " -> "

# Class labels for ``is_delayed`` values 0 and 1.
DELAYED_STATUS = "Delayed"
STATUS_CLASSES = ("On Time", DELAYED_STATUS)

# Routes with fewer flights than this are excluded from per-route tables.
MIN_ROUTE_FLIGHTS = 3

DEFAULT_SEED = 42
