"""Analyses of booking volumes, fares, routes, hotels and customers."""
