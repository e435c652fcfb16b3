"""Tests of the billreach jobs."""
