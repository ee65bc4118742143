"""Geocoding of visitor cities: selecting cities to look up, parsing geocoder responses and auditing the results."""
