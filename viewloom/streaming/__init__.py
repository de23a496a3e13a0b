"""Tables updated incrementally from view and subscription events using Structured Streaming.

Only the closed-window stream uses a watermark. The others apply events by event date, however late they arrive.
"""
