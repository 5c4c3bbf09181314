"""Site settings that the built-in queries pass as arguments to the analytics functions."""

HOST = "www.site.example"
ORIGIN = f"https://{HOST}"
SIGNUP_CONFIRM_PATH = "/register/confirm"
SIGNUP_STAGES = {
    "reached_home": "/",
    "reached_form": "/register",
    "reached_confirm": SIGNUP_CONFIRM_PATH,
}
