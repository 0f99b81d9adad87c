"""Jobs for tips: short user comments about businesses, consumed from a topic as JSON."""
