"""Descriptive analytics on ratings and the movie catalog, implemented as DataFrame transformations."""
