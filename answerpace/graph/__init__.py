"""Graph analytics on the asker-responder help graph and the responder-tag graph."""
