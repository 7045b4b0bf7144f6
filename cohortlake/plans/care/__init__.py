"""Jobs for patient care data: episodes, stays and beds."""
