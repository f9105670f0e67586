"""Reference model for page traffic and conversion."""

from datetime import date
from tests.model.revenue import total

COUNTERS = "new_cust phone_all phone_new cmt_cust chat_cust cmt_page chat_page chat_new chat_old orders".split()
PAGES = "fb_main fb_garden fb_kitchen fb_studio ig line_main line_club".split()
