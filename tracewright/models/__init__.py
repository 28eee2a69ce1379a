"""Models trained on a trace. Predictive models use a temporal split: fit on the earlier part, applied to the rest."""
