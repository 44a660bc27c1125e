"""Generate draft English translations of German role labels."""
