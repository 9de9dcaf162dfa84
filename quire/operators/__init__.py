"""Generic DataFrame operators over entity specs."""
