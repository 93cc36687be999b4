"""Batch operators on trades, bars and labelled bars."""
