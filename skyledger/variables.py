"""The daily variables included in every request and required in every payload."""

from typing import NamedTuple


class Variable(NamedTuple):
    code: str
    name: str
    unit: str
    category: str


# The weather service's codes and units, in the order in which they are requested and validated.
STANDARD_VARIABLES = (
    Variable("temperature_2m_max", "Maximum temperature", "°C", "temperature"),
    Variable("temperature_2m_min", "Minimum temperature", "°C", "temperature"),
    Variable("temperature_2m_mean", "Mean temperature", "°C", "temperature"),
    Variable(
        "apparent_temperature_mean", "Mean apparent temperature", "°C", "temperature"
    ),
    Variable("precipitation_sum", "Total precipitation", "mm", "precipitation"),
    Variable("rain_sum", "Rain", "mm", "precipitation"),
    Variable("snowfall_sum", "Snowfall", "cm", "precipitation"),
    Variable("windspeed_10m_max", "Maximum wind speed", "km/h", "wind"),
    Variable("shortwave_radiation_sum", "Solar radiation", "MJ/m²", "radiation"),
    Variable("sunshine_duration", "Sunshine duration", "s", "radiation"),
)

DESCRIPTIONS = {
    "temperature_2m_max": "The day's highest air temperature, two metres above the ground.",
    "temperature_2m_min": "The day's lowest air temperature, two metres above the ground.",
    "temperature_2m_mean": "The air temperature two metres above the ground, averaged over the day.",
    "apparent_temperature_mean": "How warm the day felt on average, given humidity, wind and sun.",
    "precipitation_sum": "All water that fell during the day, as rain, showers or snow.",
    "rain_sum": "The part of the day's precipitation that fell as rain.",
    "snowfall_sum": "The depth of the fresh snow that fell during the day.",
    "windspeed_10m_max": "The day's strongest wind, ten metres above the ground.",
    "shortwave_radiation_sum": "The sun's energy that reached a square metre of ground during the day.",
    "sunshine_duration": "For how long the sun shone directly during the day.",
}

STANDARD_CODES = tuple(variable.code for variable in STANDARD_VARIABLES)

MAX_TEMPERATURE = "temperature_2m_max"
MIN_TEMPERATURE = "temperature_2m_min"
MEAN_TEMPERATURE = "temperature_2m_mean"
APPARENT_TEMPERATURE = "apparent_temperature_mean"
PRECIPITATION = "precipitation_sum"
RAIN = "rain_sum"
WIND_SPEED = "windspeed_10m_max"
RADIATION = "shortwave_radiation_sum"
SUNSHINE = "sunshine_duration"

WET_DAY_THRESHOLD_MM = 1.0
