"""Analyses of answer speed by responder, tag, time and profile."""
