"""Models trained on existing links and labels to predict the missing ones."""
