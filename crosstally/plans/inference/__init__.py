"""Tests of association between answers, within countries and between waves."""
